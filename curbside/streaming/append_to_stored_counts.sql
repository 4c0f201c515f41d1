-- include: screened_messages from ride_messages
SELECT ride_status, count, window_start, window_end FROM status_counts
UNION ALL
SELECT ride_status, count(*) AS count, time_bucket(INTERVAL 1 HOUR, publish_time) AS window_start,
    time_bucket(INTERVAL 1 HOUR, publish_time) + INTERVAL 1 HOUR AS window_end
FROM stops
GROUP BY ALL
