SELECT
    pickup_location_id, dropoff_location_id,
    count(*) AS est_trips, (sum(count(*)) OVER ())::BIGINT AS all_trips
FROM reported_trips
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY pickup_location_id, dropoff_location_id
QUALIFY est_trips * 1000 >= all_trips
