-- include: screened_messages from ride_messages
WITH hours AS (
    SELECT time_bucket(INTERVAL 1 HOUR, publish_time) AS window_start, ride_status,
        count(*) AS count, try_cast(sum(passenger_count) AS BIGINT) AS passengers
    FROM stops
    GROUP BY ALL
),
stored (target, ride_status, instant, amount) AS (
    SELECT 'filtered_records', ride_status, timestamp, passenger_count FROM filtered_records
    UNION ALL
    SELECT 'filtered_records', ride_status, timestamp, passenger_count FROM stops
    UNION ALL
    SELECT 'status_counts', ride_status, window_start, count FROM status_counts
    UNION ALL
    SELECT 'status_counts', ride_status, window_start, count FROM hours
    UNION ALL
    SELECT 'passenger_counts', 'pickup', window_start, sum_passengers FROM passenger_counts
    UNION ALL
    SELECT 'passenger_counts', ride_status, window_start, passengers
    FROM hours
    WHERE ride_status = 'pickup'
)
SELECT target, ride_status, instant::DATE AS day, count(*) AS stored_rows,
    try_cast(coalesce(sum(amount), 0) AS BIGINT) AS total
FROM stored
GROUP BY ALL
