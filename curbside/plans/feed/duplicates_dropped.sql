-- include: screened_messages from ride_messages
WITH ranked AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, publish_time) AS window_start,
        row_number() OVER (
            PARTITION BY window_start, ride_status, ride_id ORDER BY publish_time, message_id
        ) = 1 AS is_first
    FROM stops
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, ride_status,
    count(*) AS messages, count(*) FILTER (is_first) AS rides,
    count(*) FILTER (NOT is_first) AS duplicates,
    coalesce(sum(passenger_count), 0)::BIGINT AS passengers_all,
    coalesce(sum(passenger_count) FILTER (is_first), 0)::BIGINT AS passengers_first
FROM ranked
GROUP BY window_start, ride_status
