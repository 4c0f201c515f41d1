-- Subqueries for a subscription: `messages` (each once, with the reason for rejecting it),
-- `members` (the last value of each top-level key), `valid` and `stops`.
decoded AS (
    SELECT message_id, publish_time, data, count(*) AS deliveries, try(decode(data)) AS text
    FROM $source
    GROUP BY message_id, publish_time, data
),
documents AS (
    -- json_valid also takes trailing commas and other spellings of NaN and Infinity.
    SELECT *,
        CASE WHEN json_valid(text)
            AND regexp_full_match(
                bare, '(?:[\s{}\[\]:,"]|true|false|null|NaN|-?Infinity|-?\d[\d.eE+-]*)*')
            AND NOT regexp_matches(bare, ',\s*[\]}]')
        THEN text END AS document
    FROM (SELECT *, regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g') AS bare FROM decoded)
),
members AS (
    SELECT message_id, publish_time, member.key, member.type, member.value ->> '$' AS value
    FROM documents, json_each(document) AS member
    WHERE json_type(document) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY message_id, member.key ORDER BY member.id DESC) = 1
),
objects AS (
    SELECT message_id, list(key) AS keys, map_from_entries(list((key, value))) AS fields
    FROM members
    GROUP BY message_id
),
messages AS (
    SELECT message_id, publish_time, data, deliveries, fields,
        fields['ride_id'] AS ride_id,
        fields['ride_status'] AS ride_status,
        CASE WHEN regexp_full_match(fields['timestamp'],
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN try_cast(fields['timestamp'] AS TIMESTAMPTZ) END AS timestamp,
        CASE WHEN regexp_full_match(fields['passenger_count'], '-?\d+')
            THEN try_cast(fields['passenger_count'] AS BIGINT) END AS passenger_count,
        CASE
            WHEN data IS NOT NULL AND text IS NULL THEN 'bad_encoding'
            WHEN document IS NULL THEN 'not_json'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            WHEN keys IS NULL OR NOT list_contains(keys, 'ride_id') THEN 'missing:ride_id'
            WHEN NOT list_contains(keys, 'timestamp') THEN 'missing:timestamp'
            WHEN NOT list_contains(keys, 'ride_status') THEN 'missing:ride_status'
            WHEN NOT list_contains(keys, 'passenger_count') THEN 'missing:passenger_count'
            WHEN fields['passenger_count'] IS NOT NULL AND passenger_count IS NULL THEN 'bad_type'
        END AS reason
    FROM documents LEFT JOIN objects USING (message_id)
),
valid AS (SELECT * FROM messages WHERE reason IS NULL),
stops AS (SELECT * FROM valid WHERE ride_status IN ('pickup', 'dropoff'))
