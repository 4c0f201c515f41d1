-- include: screened_messages from ride_messages
WITH marked AS (
    SELECT *,
        coalesce(publish_time > lag(publish_time) OVER ride + INTERVAL 300 SECOND, true) AS starts
    FROM valid
    WHERE ride_id IS NOT NULL
    WINDOW ride AS (PARTITION BY ride_id ORDER BY publish_time, message_id)
),
numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY ride_id ORDER BY publish_time) AS session
    FROM marked
)
SELECT ride_id, min(publish_time) AS first_published, max(publish_time) AS last_published,
    count(*) AS messages,
    count(*) FILTER (ride_status = 'pickup') > 0 AS has_pickup,
    count(*) FILTER (ride_status = 'dropoff') > 0 AS has_dropoff
FROM numbered
GROUP BY ride_id, session
