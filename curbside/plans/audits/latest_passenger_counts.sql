SELECT sum_passengers, window_start, window_end
FROM passenger_counts
ORDER BY window_end DESC, window_start DESC, sum_passengers DESC
LIMIT 100
