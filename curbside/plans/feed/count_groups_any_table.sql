SELECT ts::DATE::TIMESTAMP AS window_start, (ts::DATE + 1)::TIMESTAMP AS window_end,
    event_type AS "group", count(DISTINCT [user_id]) AS count, count(*) AS count_all,
    count(*) - count(DISTINCT [user_id]) AS duplicates
FROM events
WHERE ts IS NOT NULL
GROUP BY ALL
