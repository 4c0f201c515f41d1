SELECT ride_id, timestamp, ride_status, passenger_count, processed,
    timezone('UTC', processed)::DATE AS day
FROM filtered_records
QUALIFY ride_id IS NULL OR row_number() OVER (
    PARTITION BY ride_id, ride_status
    ORDER BY processed, timestamp NULLS LAST, passenger_count NULLS LAST
) = 1
