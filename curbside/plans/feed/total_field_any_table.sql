WITH per_id AS (
    SELECT ts::DATE AS day, event_type, user_id, count(*) AS rows,
        first(coalesce(value, 0) ORDER BY ts, coalesce(value, 0)) AS first_value,
        sum(coalesce(value, 0)) AS all_values
    FROM events
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT day::TIMESTAMP AS window_start, (day + 1)::TIMESTAMP AS window_end, event_type AS "group",
    sum(rows - 1)::BIGINT AS duplicates, sum(first_value) AS total, sum(all_values) AS total_all
FROM per_id
GROUP BY day, event_type
