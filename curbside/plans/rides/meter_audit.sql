WITH steps AS (
    SELECT *,
        lag(meter_reading) OVER (PARTITION BY ride_id ORDER BY timestamp, meter_reading) AS previous
    FROM (SELECT DISTINCT * FROM ride_points)
    WHERE ride_id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(meter_reading)
)
SELECT ride_id, count(*) AS readings, count(*) FILTER (meter_reading < previous) AS falls,
    count(*) FILTER (
        isfinite(meter_increment) AND abs(meter_reading - point_idx * meter_increment) > 0.01
    ) AS off_step,
    max(meter_reading) AS max_reading
FROM steps
GROUP BY ride_id
HAVING falls > 0 OR off_step > 0
