-- include: screened_messages from ride_messages
SELECT message_id, publish_time, ride_id, ride_status, passenger_count
FROM stops
WINDOW ride AS (PARTITION BY ride_id, ride_status ORDER BY publish_time, message_id)
QUALIFY coalesce(publish_time > lag(publish_time) OVER ride + INTERVAL 3 HOUR, true)
