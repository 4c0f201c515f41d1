-- include: complete_trips from ride_points
WITH candidates AS (
    SELECT pickup_time, passenger_count,
        unnest(range(time_bucket(INTERVAL 1 MINUTE, pickup_time), dropoff_time, INTERVAL 1 MINUTE))
            AS at_time
    FROM trips
    WHERE seconds > 0 AND seconds <= 21600
)
SELECT at_time, count(*) AS rides, coalesce(sum(passenger_count), 0)::BIGINT AS passengers
FROM candidates
WHERE pickup_time <= at_time
GROUP BY at_time
