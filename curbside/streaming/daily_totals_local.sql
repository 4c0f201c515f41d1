-- include: screened_messages from ride_messages
WITH firsts AS (
    SELECT time_bucket(INTERVAL 24 HOUR, timezone('UTC', publish_time), INTERVAL 5 HOUR) AS start,
        ride_status, ride_id, first(passenger_count ORDER BY publish_time, message_id) AS passengers
    FROM stops
    GROUP BY ALL
)
SELECT strftime(start, '%Y-%m-%d %H:%M:%S.%f UTC') AS window_start,
    strftime(start + INTERVAL 24 HOUR, '%Y-%m-%d %H:%M:%S.%f UTC') AS window_end,
    ride_status, count(*) AS count,
    if(ride_status = 'pickup', coalesce(sum(passengers), 0), NULL)::BIGINT AS sum_passengers
FROM firsts
GROUP BY start, ride_status
