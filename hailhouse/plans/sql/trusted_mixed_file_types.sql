SELECT
    vendor_id, pickup_datetime, dropoff_datetime, riders AS passenger_count, trip_distance,
    rate_code_id, store_and_fwd_flag, pickup_location_id, dropoff_location_id,
    payment_code AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, year, month
FROM restated_rows
WHERE taxi_type = 'Yellow'
