-- include: screened_messages from ride_messages
WITH judged AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, publish_time) AS window_start,
        EXISTS (
            SELECT 1 FROM filtered_records AS landed
            WHERE landed.ride_id IS NOT DISTINCT FROM stops.ride_id
                AND landed.ride_status = stops.ride_status
        ) AS known
    FROM stops
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, ride_status,
    count(DISTINCT [ride_id]) FILTER (NOT known) AS count, count(*) FILTER (known) AS seen_before
FROM judged
GROUP BY window_start, ride_status
