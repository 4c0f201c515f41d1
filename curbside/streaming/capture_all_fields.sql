-- include: screened_messages from ride_messages
SELECT message_id, ride_id,
    CASE WHEN regexp_full_match(fields['point_idx'], '-?\d+')
        THEN try_cast(fields['point_idx'] AS INTEGER) END AS point_idx,
    try_cast(fields['latitude'] AS DOUBLE) AS latitude,
    try_cast(fields['longitude'] AS DOUBLE) AS longitude,
    timestamp,
    try_cast(fields['meter_reading'] AS DOUBLE) AS meter_reading,
    try_cast(fields['meter_increment'] AS DOUBLE) AS meter_increment,
    ride_status, passenger_count
FROM messages
WHERE reason IS NULL OR reason NOT IN ('bad_encoding', 'not_json', 'not_object')
