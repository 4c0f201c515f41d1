SELECT ride_status, count, window_start, window_end
FROM status_counts
ORDER BY window_end DESC, window_start DESC, count DESC, ride_status
LIMIT 100
