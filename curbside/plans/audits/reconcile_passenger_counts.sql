WITH windows AS (
    SELECT window_start, window_end, sum(sum_passengers)::BIGINT AS stored
    FROM passenger_counts
    GROUP BY ALL
),
pickups AS (SELECT * FROM filtered_records WHERE ride_status = 'pickup' AND timestamp IS NOT NULL),
compared AS (
    SELECT coalesce(w.window_start, time_bucket(INTERVAL 1 HOUR, timestamp)) AS window_start,
        coalesce(w.window_end, time_bucket(INTERVAL 1 HOUR, timestamp) + INTERVAL 1 HOUR)
            AS window_end,
        stored, coalesce(sum(passenger_count), 0)::BIGINT AS recomputed
    FROM windows AS w
    FULL JOIN pickups ON timestamp >= w.window_start AND timestamp < w.window_end
    GROUP BY ALL
)
SELECT *, coalesce(stored, 0) - recomputed AS diff FROM compared
