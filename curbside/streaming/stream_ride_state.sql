-- include: screened_messages from ride_messages
SELECT ride_id, ride_status, timestamp, passenger_count, count(*) OVER ride AS messages
FROM valid
WHERE ride_id IS NOT NULL AND timestamp IS NOT NULL
WINDOW ride AS (PARTITION BY ride_id)
QUALIFY row_number() OVER (ride ORDER BY timestamp DESC, publish_time DESC, message_id DESC) = 1
