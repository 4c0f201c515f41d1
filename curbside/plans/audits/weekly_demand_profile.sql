WITH hours AS (
    SELECT date_trunc('hour', timezone('UTC', timestamp)) - INTERVAL 5 HOUR AS local_hour,
        count(DISTINCT [ride_id]) AS trips
    FROM filtered_records
    WHERE ride_status = 'pickup' AND timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT isodow(local_hour)::INTEGER AS weekday, hour(local_hour)::INTEGER AS hour_of_day,
    count(*) AS hours, sum(trips)::BIGINT AS trips, max(trips) AS peak_trips,
    avg(trips) AS mean_trips
FROM hours
GROUP BY ALL
