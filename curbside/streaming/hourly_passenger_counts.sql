-- include: screened_messages from ride_messages
SELECT coalesce(sum(passenger_count), 0)::BIGINT AS sum_passengers,
    time_bucket(INTERVAL 1 HOUR, publish_time) AS window_start,
    time_bucket(INTERVAL 1 HOUR, publish_time) + INTERVAL 1 HOUR AS window_end
FROM stops
WHERE ride_status = 'pickup'
GROUP BY ALL
