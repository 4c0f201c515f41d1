WITH repeats AS (
    SELECT coalesce(min(ack_time) OVER (PARTITION BY message_id) < delivery_time, false)
            AS after_acknowledgement,
        publish_time <> first_value(publish_time) OVER in_order
            OR data IS DISTINCT FROM first_value(data) OVER in_order AS changed,
        (epoch_us(delivery_time) - epoch_us(first_value(delivery_time) OVER in_order)) / 1e6 AS gap
    FROM ride_deliveries
    WINDOW in_order AS (PARTITION BY message_id ORDER BY delivery_time, delivery_id)
    QUALIFY row_number() OVER in_order > 1
)
SELECT after_acknowledgement, changed, count(*) AS redeliveries, max(gap) AS longest_gap_seconds
FROM repeats
GROUP BY ALL
