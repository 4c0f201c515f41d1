-- include: screened_messages from ride_messages
WITH tags AS (
    SELECT DISTINCT message_id, unnest(map_keys(attributes)) AS tag,
        unnest(map_values(attributes)) AS value
    FROM ride_messages
)
SELECT tag, value, count(*) AS messages, count(reason) AS rejected,
    count(reason) / count(*) AS reject_share
FROM messages LEFT JOIN tags USING (message_id)
GROUP BY tag, value
