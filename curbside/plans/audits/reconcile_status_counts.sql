WITH windows AS (
    SELECT window_start, window_end, ride_status, sum(count)::BIGINT AS stored
    FROM status_counts
    GROUP BY ALL
),
compared AS (
    SELECT coalesce(w.window_start, time_bucket(INTERVAL 1 HOUR, timestamp)) AS window_start,
        coalesce(w.window_end, time_bucket(INTERVAL 1 HOUR, timestamp) + INTERVAL 1 HOUR)
            AS window_end,
        coalesce(w.ride_status, r.ride_status) AS ride_status,
        stored, count(timestamp) AS recomputed
    FROM windows AS w
    FULL JOIN (SELECT * FROM filtered_records WHERE timestamp IS NOT NULL) AS r
        ON r.ride_status = w.ride_status
        AND timestamp >= w.window_start AND timestamp < w.window_end
    GROUP BY ALL
)
SELECT *, coalesce(stored, 0) - recomputed AS diff FROM compared
