SELECT
    taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
    dropoff_location_id, total_amount, payment_label, span, ehail_fee,
    trip_type_code AS trip_type, year, month
FROM reported_trips
