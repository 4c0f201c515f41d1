-- include: screened_messages from ride_messages
WITH seconds AS (
    SELECT time_bucket(INTERVAL 1 SECOND, publish_time) AS start, sum(deliveries) AS deliveries,
        count(*) AS messages,
        count(*) FILTER (reason IS NULL AND ride_status IN ('pickup', 'dropoff')) AS kept
    FROM messages
    GROUP BY ALL
)
SELECT time_bucket(INTERVAL 1 HOUR, start) AS window_start, sum(deliveries)::BIGINT AS deliveries,
    sum(messages)::BIGINT AS messages, sum(messages) / 3600 AS mean_per_second,
    max(messages) AS peak_per_second, sum(kept)::BIGINT AS kept
FROM seconds
GROUP BY ALL
