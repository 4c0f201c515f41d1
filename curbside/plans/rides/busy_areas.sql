WITH RECURSIVE cells AS (
    SELECT floor(latitude * 1000)::INTEGER AS cell_lat,
        floor(longitude * 1000)::INTEGER AS cell_lon, count(*) AS stops
    FROM (SELECT DISTINCT * FROM ride_points)
    WHERE ride_status IN ('pickup', 'dropoff')
        AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
    GROUP BY ALL
),
busy AS (SELECT * FROM cells WHERE stops > (SELECT avg(stops) FROM cells)),
reached AS (
    SELECT cell_lat, cell_lon, stops, [cell_lat, cell_lon] AS origin FROM busy
    UNION
    SELECT busy.*, origin
    FROM reached JOIN busy
        ON busy.cell_lat BETWEEN reached.cell_lat - 1 AND reached.cell_lat + 1
        AND busy.cell_lon BETWEEN reached.cell_lon - 1 AND reached.cell_lon + 1
    WHERE origin < [busy.cell_lat, busy.cell_lon]
),
areas AS (SELECT cell_lat, cell_lon, stops, min(origin) AS area FROM reached GROUP BY ALL)
SELECT cell_lat, cell_lon, stops, area[1] AS area_lat, area[2] AS area_lon,
    (sum(stops) OVER (PARTITION BY area))::BIGINT AS area_stops
FROM areas
