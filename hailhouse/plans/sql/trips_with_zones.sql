SELECT
    taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
    dropoff_location_id, total_amount,
    origin.borough AS pickup_borough, origin.zone_name AS pickup_zone,
    target.borough AS dropoff_borough, target.zone_name AS dropoff_zone
FROM reported_trips
LEFT JOIN zone_lookup AS origin ON origin.locationid = pickup_location_id
LEFT JOIN zone_lookup AS target ON target.locationid = dropoff_location_id
