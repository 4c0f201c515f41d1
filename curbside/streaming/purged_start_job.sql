-- include: screened_messages from ride_messages
WITH firsts AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, publish_time) AS window_start, ride_status, ride_id,
        first(passenger_count ORDER BY publish_time, message_id) AS passengers
    FROM stops
    WHERE publish_time >= TIMESTAMPTZ '2024-03-09 03:00:30+00'
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, ride_status, count(*) AS count,
    if(ride_status = 'pickup', coalesce(sum(passengers), 0), NULL)::BIGINT AS sum_passengers
FROM firsts
GROUP BY window_start, ride_status
