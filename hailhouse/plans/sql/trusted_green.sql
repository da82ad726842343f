SELECT
    vendor_id, pickup_datetime, dropoff_datetime, store_and_fwd_flag, rate_code_id,
    pickup_location_id, dropoff_location_id, riders AS passenger_count, trip_distance, fare_amount,
    extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
    payment_code AS payment_type, trip_type_code AS trip_type, congestion_surcharge, year, month
FROM source_rows
WHERE taxi_type = 'Green'
