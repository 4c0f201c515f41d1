WITH cells AS (
    SELECT timezone('UTC', timestamp)::DATE AS day, floor(latitude * 100)::INTEGER AS cell_lat,
        floor(longitude * 100)::INTEGER AS cell_lon, count(DISTINCT ride_id) AS rides
    FROM ride_points
    WHERE ride_status = 'pickup' AND ride_id IS NOT NULL AND timestamp IS NOT NULL
        AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
    GROUP BY ALL
)
SELECT day,
    (row_number() OVER (PARTITION BY day ORDER BY rides DESC, cell_lat, cell_lon))::INT AS place,
    cell_lat, cell_lon, rides
FROM cells
QUALIFY place <= 10
