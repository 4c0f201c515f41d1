SELECT DISTINCT message_id, publish_time, coalesce(octet_length(data), 0) AS data_bytes
FROM ride_messages
