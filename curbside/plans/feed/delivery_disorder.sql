-- A view does not show when its files arrived, so this takes them in the order of their names.
WITH deliveries AS (
    SELECT message_id, publish_time, row_number() OVER () AS arrival FROM ride_messages
),
firsts AS (
    SELECT epoch_us(max(publish_time) OVER (ORDER BY arrival)) - epoch_us(publish_time) AS behind
    FROM deliveries
    QUALIFY arrival = min(arrival) OVER (PARTITION BY message_id)
),
counted AS (
    SELECT lateness_seconds, (SELECT count(*) FROM firsts) AS messages,
        (SELECT count(*) FROM firsts WHERE behind > lateness_seconds * 1e6) AS at_risk
    FROM (SELECT unnest([0, 10, 60, 600, 3600, 21600]) AS lateness_seconds)
)
SELECT *, at_risk / nullif(messages, 0) AS at_risk_share,
    (SELECT max(behind) FROM firsts) / 1e6 AS worst_seconds
FROM counted
