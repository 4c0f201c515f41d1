WITH windows AS (
    SELECT ride_status AS series, ride_status, window_start, window_end
    FROM status_counts
    WHERE ride_status IN ('pickup', 'dropoff')
    UNION
    SELECT 'passengers', 'pickup', window_start, window_end FROM passenger_counts
),
covering AS (
    SELECT * FROM windows WHERE window_start < window_end
    UNION ALL
    -- The two ends of each series, as windows without any length.
    SELECT series, ride_status, unnest(ends), unnest(ends)
    FROM (
        SELECT series, ride_status, [min(window_start), max(window_end)] AS ends
        FROM windows
        GROUP BY ALL
    )
    WHERE ends[1] < ends[2]
),
gaps AS (
    SELECT series, ride_status, window_start AS gap_end,
        max(window_end) OVER (
            PARTITION BY series ORDER BY window_start, window_end
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS gap_start
    FROM covering
    QUALIFY gap_start < gap_end
)
SELECT series, gap_start, gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
    (
        SELECT count(*) FROM filtered_records AS r
        WHERE r.ride_status = gaps.ride_status AND timestamp >= gap_start AND timestamp < gap_end
    ) AS landed
FROM gaps
