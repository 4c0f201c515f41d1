SELECT sum(passenger_count)::BIGINT AS sum_passengers
FROM filtered_records
WHERE ride_status = 'pickup'
    AND timestamp > TIMESTAMPTZ '2024-03-05 07:00:00+00'
    AND timestamp <= TIMESTAMPTZ '2024-03-05 08:00:00+00'
