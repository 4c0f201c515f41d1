WITH hours AS (
    SELECT time_bucket(INTERVAL 1 HOUR, timestamp) AS window_start,
        coalesce(sum(passenger_count) FILTER (ride_status = 'pickup'), 0)::BIGINT AS at_pickup,
        coalesce(sum(passenger_count) FILTER (ride_status = 'dropoff'), 0)::BIGINT AS at_dropoff
    FROM filtered_records
    WHERE timestamp IS NOT NULL AND ride_status IN ('pickup', 'dropoff')
    GROUP BY ALL
)
SELECT *, at_pickup - at_dropoff AS difference,
    (sum(at_pickup - at_dropoff) OVER (ORDER BY window_start))::BIGINT AS running_difference
FROM hours
