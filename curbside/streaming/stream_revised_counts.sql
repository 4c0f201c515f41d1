-- include: screened_messages from ride_messages
SELECT time_bucket(INTERVAL 1 HOUR, timestamp) AS window_start,
    time_bucket(INTERVAL 1 HOUR, timestamp) + INTERVAL 1 HOUR AS window_end,
    ride_status, count(DISTINCT [ride_id]) AS count, max(publish_time) AS last_published
FROM stops
WHERE timestamp IS NOT NULL
GROUP BY ALL
