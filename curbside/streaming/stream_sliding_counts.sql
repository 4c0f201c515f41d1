-- include: screened_messages from ride_messages
WITH firsts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, publish_time) - to_minutes(back) AS window_start,
        ride_status, ride_id, first(passenger_count ORDER BY publish_time, message_id) AS passengers
    FROM (SELECT *, unnest(range(0, 60, 5)) AS back FROM stops)
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, ride_status, count(*) AS count,
    if(ride_status = 'pickup', coalesce(sum(passengers), 0), NULL)::BIGINT AS sum_passengers
FROM firsts
GROUP BY window_start, ride_status
