-- include: screened_messages from test_messages
WITH firsts AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, publish_time) AS window_start, ride_status, ride_id,
        count(*) AS messages,
        first(passenger_count ORDER BY publish_time, message_id) AS passengers
    FROM stops
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, ride_status, count(*) AS count,
    sum(messages - 1)::BIGINT AS duplicates,
    if(ride_status = 'pickup', coalesce(sum(passengers), 0), NULL)::BIGINT AS sum_passengers
FROM firsts
GROUP BY window_start, ride_status
