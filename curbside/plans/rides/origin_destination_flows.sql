-- include: complete_trips from ride_points
SELECT
    floor(from_latitude * 20)::INTEGER AS from_lat, floor(from_longitude * 20)::INTEGER AS from_lon,
    floor(to_latitude * 20)::INTEGER AS to_lat, floor(to_longitude * 20)::INTEGER AS to_lon,
    count(*) AS rides, coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
    median(seconds) AS median_seconds
FROM located_trips
WHERE seconds > 0
GROUP BY ALL
