-- The trips whose way of payment is predicted.
SELECT taxi_type, pickup_datetime, pickup_location_id, payment_type = 1 AS is_card
FROM reported_trips
WHERE year = 2020 AND coalesce(payment_type IN (1, 2), true)
