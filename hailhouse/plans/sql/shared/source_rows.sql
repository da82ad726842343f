-- Every source row under the trusted names, with codes converted and as reported.
SELECT
    *,
    TRY_CAST(trunc(ratecodeid) AS INTEGER) AS rate_code_id,
    TRY_CAST(trunc(passenger_count) AS INTEGER) AS riders,
    TRY_CAST(trunc(payment_type) AS INTEGER) AS payment_code,
    TRY_CAST(trunc(trip_type) AS INTEGER) AS trip_type_code,
    vendorid AS vendor_id,
    pulocationid AS pickup_location_id,
    dolocationid AS dropoff_location_id,
    coalesce(lpep_pickup_datetime, tpep_pickup_datetime) AS pickup_datetime,
    coalesce(lpep_dropoff_datetime, tpep_dropoff_datetime) AS dropoff_datetime,
    year(pickup_datetime)::INTEGER AS year,
    month(pickup_datetime)::INTEGER AS month,
    CASE WHEN abs(total_amount) <= 1e9 THEN round(total_amount * 100)::BIGINT ELSE 0 END AS cents
FROM (
    SELECT 'Green' AS taxi_type, * FROM green_trips
    UNION ALL BY NAME
    SELECT 'Yellow' AS taxi_type, * FROM yellow_trips
)
