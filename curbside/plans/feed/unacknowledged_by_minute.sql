WITH messages AS (
    SELECT min(publish_time) AS published, min(ack_time) AS acknowledged,
        min(publish_time) + INTERVAL 6 HOUR AS expiry
    FROM ride_deliveries
    GROUP BY message_id
),
candidates AS (
    SELECT *, unnest(range(
        time_bucket(INTERVAL 1 MINUTE, published), least(acknowledged, expiry), INTERVAL 1 MINUTE
    )) AS at_time
    FROM messages
)
SELECT at_time, count(*) AS unacknowledged,
    count(*) FILTER (acknowledged IS NULL OR acknowledged > expiry) AS expiring,
    (epoch_us(at_time) - epoch_us(min(published))) / 1e6 AS oldest_age_seconds
FROM candidates
WHERE published <= at_time
GROUP BY at_time
