-- The trips whose duration is predicted.
SELECT taxi_type, pickup_datetime, pickup_location_id, dropoff_location_id, trip_distance, seconds
FROM measured_rides
WHERE year = 2020
