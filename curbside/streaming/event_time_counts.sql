-- include: screened_messages from ride_messages
WITH judged AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, timestamp) AS window_start,
        window_start + INTERVAL 1 HOUR AS window_end,
        publish_time < window_end + INTERVAL 20 SECOND AS on_time
    FROM stops
    WHERE timestamp IS NOT NULL
)
SELECT window_start, window_end, ride_status,
    count(*) FILTER (on_time) AS count, count(*) FILTER (NOT on_time) AS late,
    if(ride_status = 'pickup', coalesce(sum(passenger_count) FILTER (on_time), 0), NULL)::BIGINT
        AS sum_passengers
FROM judged
GROUP BY window_start, window_end, ride_status
