WITH messages AS (
    SELECT time_bucket(INTERVAL 1 HOUR, min(publish_time)) AS window_start,
        (epoch_us(min(delivery_time)) - epoch_us(min(publish_time))) / 1e6 AS delivery,
        (epoch_us(min(ack_time)) - epoch_us(min(delivery_time))) / 1e6 AS handling
    FROM ride_deliveries
    GROUP BY message_id
)
SELECT window_start, stage, count(*) AS messages,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99,
    max(delay) AS longest
FROM messages UNPIVOT (delay FOR stage IN (delivery, handling))
GROUP BY window_start, stage
