-- include: screened_messages from ride_messages
SELECT message_id, publish_time, ride_id, timestamp, ride_status, passenger_count FROM valid
