-- include: screened_messages from ride_messages
SELECT reason, count(*) AS messages,
    min(publish_time) AS first_seen, max(publish_time) AS last_seen,
    first(message_id ORDER BY publish_time, message_id) AS first_message_id,
    first(try(decode(data)) ORDER BY publish_time, message_id) AS first_payload
FROM messages
WHERE reason IS NOT NULL
GROUP BY reason
