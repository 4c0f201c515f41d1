-- include: screened_messages from ride_messages
SELECT key AS field,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(type)
    END AS json_type,
    count(*) AS messages, min(publish_time) AS first_seen, max(publish_time) AS last_seen
FROM members
GROUP BY ALL
