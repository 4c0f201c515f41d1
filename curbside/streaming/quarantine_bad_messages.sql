-- include: screened_messages from ride_messages
SELECT message_id, publish_time, reason, coalesce(octet_length(data), 0) AS data_bytes
FROM messages
WHERE reason IS NOT NULL
