SELECT
    pickup_location_id,
    dropoff_location_id,
    count(*) AS trips,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM reported_trips
WHERE seconds BETWEEN 60 AND 10800
    AND pickup_location_id IS NOT NULL
    AND dropoff_location_id IS NOT NULL
GROUP BY pickup_location_id, dropoff_location_id
