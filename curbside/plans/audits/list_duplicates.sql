SELECT ride_id, ride_status, count(*) AS copies, min(processed) AS first_processed,
    max(processed) AS last_processed, count(DISTINCT passenger_count) > 1 AS passengers_differ
FROM filtered_records
WHERE ride_id IS NOT NULL
GROUP BY ride_id, ride_status
HAVING count(*) > 1
