-- include: screened_messages from ride_messages
WITH hours AS (
    SELECT ride_status, time_bucket(INTERVAL 1 HOUR, publish_time) AS published,
        time_bucket(INTERVAL 1 HOUR, timestamp) AS sourced
    FROM stops
    WHERE timestamp IS NOT NULL
)
SELECT window_start, ride_status,
    count(*) FILTER (published = window_start) AS by_publish,
    count(*) FILTER (sourced = window_start) AS by_source,
    count(*) FILTER (sourced <> window_start) AS moved_in,
    count(*) FILTER (published <> window_start) AS moved_out
FROM (SELECT *, unnest(list_distinct([published, sourced])) AS window_start FROM hours)
GROUP BY window_start, ride_status
