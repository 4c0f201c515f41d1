-- include: screened_messages from ride_messages
SELECT window_seconds, ride_status, count(*) AS messages,
    count(*) - count(DISTINCT [ride_id]) AS repeats,
    count(*) - count(DISTINCT (ride_id, floor(epoch(publish_time) / window_seconds))) AS caught,
    repeats - caught AS leaked
FROM (SELECT *, unnest([60, 3600, 86400]) AS window_seconds FROM stops)
GROUP BY window_seconds, ride_status
