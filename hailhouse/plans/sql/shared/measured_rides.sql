-- The trips with a believable duration and distance, which the models learn from.
SELECT *
FROM reported_trips
WHERE seconds BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100
