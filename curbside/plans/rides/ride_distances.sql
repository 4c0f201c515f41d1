WITH positions AS (
    SELECT DISTINCT ride_id, timestamp, latitude, longitude
    FROM ride_points
    WHERE ride_id IS NOT NULL AND timestamp IS NOT NULL
        AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
),
legs AS (
    SELECT ride_id,
        (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER ride)) / 3.6e9 AS hours,
        sin(radians(latitude - lag(latitude) OVER ride) / 2) ** 2
            + cos(radians(latitude)) * cos(radians(lag(latitude) OVER ride))
            * sin(radians(longitude - lag(longitude) OVER ride) / 2) ** 2 AS haversine,
        2 * 6371 * asin(sqrt(if(haversine > 1, 1, haversine))) AS length
    FROM positions
    WINDOW ride AS (PARTITION BY ride_id ORDER BY timestamp, latitude, longitude)
)
SELECT ride_id, count(*) AS points, count(*) FILTER (length > 200 * hours) AS jumps,
    coalesce(sum(length) FILTER (length <= 200 * hours), 0) AS km
FROM legs
GROUP BY ride_id
