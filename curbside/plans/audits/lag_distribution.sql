WITH lags AS (
    SELECT timezone('UTC', processed)::DATE AS day,
        (epoch_us(processed) - epoch_us(timestamp)) / 1e6 AS lag
    FROM filtered_records
    WHERE timestamp IS NOT NULL
)
SELECT day, count(*) AS records, count(*) FILTER (lag < 1) AS under_1s, min(lag) AS min_lag,
    list(lag ORDER BY lag)[(count(*) * 50 + 99) // 100] AS p50,
    list(lag ORDER BY lag)[(count(*) * 90 + 99) // 100] AS p90,
    list(lag ORDER BY lag)[(count(*) * 99 + 99) // 100] AS p99,
    max(lag) AS max_lag, avg(lag) AS mean_lag
FROM lags
GROUP BY day
