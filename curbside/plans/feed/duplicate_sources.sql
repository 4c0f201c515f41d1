-- include: screened_messages from ride_messages
WITH judged AS (
    SELECT ride_status, deliveries,
        CASE
            WHEN row_number() OVER ride = 1 THEN 'first'
            WHEN row_number() OVER payload > 1 THEN 'republished'
            ELSE 'conflicting'
        END AS kind
    FROM stops
    WHERE ride_id IS NOT NULL
    WINDOW ride AS (PARTITION BY ride_id, ride_status ORDER BY publish_time, message_id),
        payload AS (PARTITION BY ride_id, ride_status, data ORDER BY publish_time, message_id)
)
SELECT ride_status, kind, count(*) AS deliveries FROM judged GROUP BY ALL
UNION ALL
SELECT ride_status, 'redelivered', sum(deliveries - 1)::BIGINT
FROM judged
WHERE deliveries > 1
GROUP BY ride_status
