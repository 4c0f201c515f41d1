-- include: screened_messages from ride_messages
SELECT p.message_id AS pickup_id, p.ride_id, p.publish_time AS pickup_published,
    d.message_id AS dropoff_id, d.publish_time AS dropoff_published
FROM (SELECT * FROM stops WHERE ride_status = 'pickup' AND ride_id IS NOT NULL) AS p
LEFT JOIN (SELECT * FROM stops WHERE ride_status = 'dropoff') AS d
    ON d.ride_id = p.ride_id
    AND d.publish_time BETWEEN p.publish_time AND p.publish_time + INTERVAL 6 HOUR
QUALIFY row_number() OVER (PARTITION BY p.message_id ORDER BY d.publish_time, d.message_id) = 1
