SELECT count(DISTINCT ride_id) AS distinct_recno, count(ride_id) AS all_recno
FROM filtered_records
WHERE ride_status = 'dropoff' AND processed < now()
