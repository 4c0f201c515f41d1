-- include: screened_messages from ride_messages
WITH wrapped_members AS (
    SELECT message_id, publish_time, member.key, member.value ->> '$' AS value
    FROM documents, json_each(document, '$[0]') AS member
    WHERE json_type(document) = 'ARRAY' AND json_array_length(document) = 1
        AND json_type(document, '$[0]') = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY message_id, member.key ORDER BY member.id DESC) = 1
),
candidates AS (
    SELECT message_id, publish_time, map_from_entries(list((key, value))) AS fields
    FROM wrapped_members
    GROUP BY ALL
    UNION ALL
    SELECT message_id, publish_time, fields FROM messages WHERE reason = 'missing:timestamp'
),
all_stops AS (
    SELECT message_id, publish_time, ride_id, ride_status, passenger_count, 0 AS recovered
    FROM stops
    UNION ALL
    SELECT message_id, publish_time, fields['ride_id'], fields['ride_status'],
        try_cast(fields['passenger_count'] AS BIGINT) AS passengers, 1
    FROM candidates
    WHERE map_contains(fields, 'ride_id') AND map_contains(fields, 'passenger_count')
        AND fields['ride_status'] IN ('pickup', 'dropoff')
        AND (fields['passenger_count'] IS NULL
            OR regexp_full_match(fields['passenger_count'], '-?\d+') AND passengers IS NOT NULL)
),
firsts AS (
    SELECT time_bucket(INTERVAL 1 HOUR, publish_time) AS window_start, ride_status, ride_id,
        first(passenger_count ORDER BY publish_time, message_id) AS passengers,
        sum(recovered) AS recovered
    FROM all_stops
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, ride_status, count(*) AS count,
    try_cast(if(ride_status = 'pickup', coalesce(sum(passengers), 0), NULL) AS BIGINT)
        AS sum_passengers,
    sum(recovered)::BIGINT AS recovered
FROM firsts
GROUP BY window_start, ride_status
