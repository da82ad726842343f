SELECT
    taxi_type,
    coalesce(origin.borough, 'Unknown') AS pickup_borough,
    coalesce(target.borough, 'Unknown') AS dropoff_borough,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY taxi_type, pickup_borough) AS share
FROM reported_trips
LEFT JOIN zone_lookup AS origin ON origin.locationid = pickup_location_id
LEFT JOIN zone_lookup AS target ON target.locationid = dropoff_location_id
GROUP BY taxi_type, pickup_borough, dropoff_borough
