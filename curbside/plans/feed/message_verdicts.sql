-- include: screened_messages from test_messages
SELECT message_id,
    coalesce(reason, if(ride_status IN ('pickup', 'dropoff'), 'keep', 'filtered')) AS verdict,
    if(verdict = 'keep', ride_status, NULL) AS ride_status,
    if(verdict = 'keep', passenger_count, NULL) AS passenger_count
FROM messages
