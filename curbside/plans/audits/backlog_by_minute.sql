WITH candidates AS (
    SELECT timestamp,
        unnest(range(time_bucket(INTERVAL 1 MINUTE, timestamp), processed, INTERVAL 1 MINUTE))
            AS at_time
    FROM filtered_records
    WHERE processed <= timestamp + INTERVAL 6 HOUR
)
SELECT at_time, count(*) AS waiting,
    (epoch_us(at_time) - epoch_us(min(timestamp))) / 1e6 AS oldest_age_seconds
FROM candidates
WHERE timestamp <= at_time
GROUP BY at_time
