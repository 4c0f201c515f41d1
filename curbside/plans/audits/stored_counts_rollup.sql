WITH stored AS (
    SELECT window_start, ride_status, count, NULL AS sum_passengers FROM status_counts
    UNION ALL
    SELECT window_start, NULL, NULL, sum_passengers FROM passenger_counts
)
SELECT grain, timezone('UTC', date_trunc(grain, timezone('UTC', window_start))) AS period_start,
    try_cast(sum(count) FILTER (ride_status = 'pickup') AS BIGINT) AS pickups,
    try_cast(sum(count) FILTER (ride_status = 'dropoff') AS BIGINT) AS dropoffs,
    try_cast(sum(sum_passengers) AS BIGINT) AS passengers,
    passengers / nullif(pickups, 0) AS passengers_per_trip
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM stored)
GROUP BY grain, period_start
