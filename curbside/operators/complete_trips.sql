-- Subqueries for a capture: `trips` (rides with exactly one pickup and one dropoff) and
-- `located_trips` (those with a usable position at both ends).
distinct_points AS (SELECT DISTINCT * FROM $source WHERE ride_id IS NOT NULL),
complete AS (
    SELECT ride_id, count(*) AS points
    FROM distinct_points
    GROUP BY ride_id
    HAVING count(*) FILTER (ride_status = 'pickup') = 1
        AND count(*) FILTER (ride_status = 'dropoff') = 1
),
trips AS (
    SELECT ride_id, p.timestamp AS pickup_time, d.timestamp AS dropoff_time,
        (epoch_us(d.timestamp) - epoch_us(p.timestamp)) / 1e6 AS seconds,
        p.passenger_count,
        if(isfinite(d.meter_reading), d.meter_reading, NULL) AS fare,
        if(isfinite(p.latitude), p.latitude, NULL) AS from_latitude,
        if(isfinite(p.longitude), p.longitude, NULL) AS from_longitude,
        if(isfinite(d.latitude), d.latitude, NULL) AS to_latitude,
        if(isfinite(d.longitude), d.longitude, NULL) AS to_longitude,
        points
    FROM complete
    JOIN distinct_points AS p USING (ride_id)
    JOIN distinct_points AS d USING (ride_id)
    WHERE p.ride_status = 'pickup' AND d.ride_status = 'dropoff'
),
located_trips AS (
    SELECT * FROM trips
    WHERE abs(from_latitude) <= 90 AND abs(from_longitude) <= 180
        AND (from_latitude <> 0 OR from_longitude <> 0)
        AND abs(to_latitude) <= 90 AND abs(to_longitude) <= 180
        AND (to_latitude <> 0 OR to_longitude <> 0)
)
