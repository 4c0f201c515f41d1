SELECT ride_status, count(*) AS messages, count(DISTINCT ride_id) AS rides,
    count(*) / (SELECT count(*) FROM ride_points) AS share
FROM ride_points
GROUP BY ride_status
