SELECT ride_id,
    count(*) FILTER (ride_status = 'pickup') AS pickups,
    count(*) FILTER (ride_status = 'dropoff') AS dropoffs,
    greatest(max(point_idx)::BIGINT + 1, 0) - count(DISTINCT point_idx) FILTER (point_idx >= 0)
        AS missing_points,
    coalesce(
        min(timestamp) FILTER (ride_status = 'dropoff')
            < min(timestamp) FILTER (ride_status = 'pickup'),
        false
    ) AS reversed,
    count(DISTINCT passenger_count) > 1 AS passengers_vary
FROM (SELECT DISTINCT * FROM ride_points WHERE ride_id IS NOT NULL)
GROUP BY ride_id
HAVING pickups <> 1 OR dropoffs <> 1 OR missing_points > 0 OR reversed OR passengers_vary
