SELECT ride_id, timestamp, ride_status, passenger_count, processed
FROM filtered_records
ORDER BY processed DESC, timestamp DESC NULLS LAST, ride_id NULLS LAST, ride_status,
    passenger_count NULLS LAST
LIMIT 100
