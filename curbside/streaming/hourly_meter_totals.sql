-- include: screened_messages from ride_messages
WITH readings AS (
    SELECT message_id, try_cast(value AS DOUBLE) AS reading
    FROM members
    WHERE key = 'meter_reading' AND type IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(reading)
),
firsts AS (
    SELECT time_bucket(INTERVAL 1 HOUR, publish_time) AS window_start, ride_id,
        first(coalesce(reading, 0) ORDER BY publish_time, message_id) AS reading
    FROM stops LEFT JOIN readings USING (message_id)
    WHERE ride_status = 'dropoff'
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS rides,
    sum(reading) AS meter_total
FROM firsts
GROUP BY window_start
