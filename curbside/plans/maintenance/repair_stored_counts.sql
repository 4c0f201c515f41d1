WITH recounted AS (
    SELECT ride_status, count(DISTINCT [ride_id]) AS count,
        time_bucket(INTERVAL 1 HOUR, timestamp) AS window_start
    FROM filtered_records
    WHERE timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT *, window_start + INTERVAL 1 HOUR AS window_end FROM recounted
UNION ALL
SELECT old.ride_status, old.count, old.window_start, old.window_end
FROM status_counts AS old
ANTI JOIN recounted
    ON recounted.ride_status = old.ride_status
    AND recounted.window_start = time_bucket(INTERVAL 1 HOUR, old.window_start)
