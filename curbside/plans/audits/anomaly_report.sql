SELECT count(*) AS records,
    count(*) - count(ride_id) AS null_ride_id,
    count(*) - count(timestamp) AS null_timestamp,
    count(*) - count(passenger_count) AS null_passengers,
    count(*) FILTER (NOT regexp_full_match(ride_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'))
        AS odd_ride_id,
    count(*) FILTER (ride_status NOT IN ('pickup', 'dropoff')) AS odd_status,
    count(*) FILTER (passenger_count NOT BETWEEN 1 AND 6) AS odd_passengers,
    count(*) FILTER (timestamp >= processed + INTERVAL 1 SECOND) AS from_future,
    count(*) FILTER (timestamp < processed - INTERVAL 6 HOUR) AS stale,
    min(passenger_count) AS min_passengers, max(passenger_count) AS max_passengers,
    min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp
FROM filtered_records
