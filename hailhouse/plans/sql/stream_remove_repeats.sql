SELECT
    vendorid AS vendor_id, lpep_pickup_datetime AS pickup_datetime,
    lpep_dropoff_datetime AS dropoff_datetime, pulocationid AS pickup_location_id,
    dolocationid AS dropoff_location_id, fare_amount, total_amount
FROM (SELECT DISTINCT * EXCLUDE (file_year, file_month) FROM green_trips)
