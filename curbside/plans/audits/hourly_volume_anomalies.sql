WITH landed AS (
    SELECT time_bucket(INTERVAL 1 HOUR, processed) AS window_start, count(*) AS records
    FROM filtered_records
    GROUP BY ALL
),
hours AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 HOUR))
        AS window_start
    FROM landed
),
filled AS (
    SELECT window_start, coalesce(records, 0) AS records,
        timezone('UTC', window_start) - INTERVAL 5 HOUR AS local_time
    FROM hours LEFT JOIN landed USING (window_start)
)
SELECT window_start, records,
    median(records) OVER (PARTITION BY hour(local_time), isodow(local_time) > 5) AS baseline,
    CASE
        WHEN records >= 2 * baseline + 10 THEN 'high'
        WHEN baseline >= 2 * records + 10 THEN 'low'
        ELSE 'normal'
    END AS verdict
FROM filled
