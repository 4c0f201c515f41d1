-- include: complete_trips from ride_points
SELECT * FROM trips
