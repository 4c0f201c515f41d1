-- include: screened_messages from ride_messages
SELECT time_bucket(INTERVAL 1 HOUR, publish_time) AS window_start,
    time_bucket(INTERVAL 1 HOUR, publish_time) + INTERVAL 1 HOUR AS window_end,
    count(*) AS messages,
    count(*) FILTER (reason IN ('bad_encoding', 'not_json', 'not_object')) AS unparsable,
    count(*) FILTER (reason LIKE 'missing:%') AS incomplete,
    count(*) FILTER (reason = 'bad_type') AS bad_type,
    count(reason) / count(*) AS reject_share,
    count(reason) * 20 > count(*) AS alert
FROM messages
GROUP BY ALL
