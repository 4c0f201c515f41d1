-- include: screened_messages from ride_messages
WITH settings AS (
    SELECT *, unnest([0, 10, 20, 60, 600, 3600]) AS hold_seconds
    FROM (SELECT unnest([60, 3600]) AS window_seconds)
),
counted AS (
    SELECT *, (SELECT count(timestamp) FROM stops) AS messages,
        (
            SELECT count(*) FROM stops
            WHERE publish_time >= time_bucket(to_seconds(window_seconds), timestamp)
                + to_seconds(window_seconds + hold_seconds)
        ) AS missed
    FROM settings
)
SELECT *, missed / nullif(messages, 0) AS missed_share FROM counted
