-- The reissued rows with the same derived columns as the first editions.
SELECT
    * EXCLUDE (payment_type, congestion_surcharge),
    'Yellow' AS taxi_type,
    ratecodeid AS rate_code_id,
    TRY_CAST(passenger_count AS INTEGER) AS riders,
    CASE WHEN regexp_full_match(trim(payment_type, ' '), '-?[0-9]{1,9}')
        THEN TRY_CAST(payment_type AS INTEGER) END AS payment_code,
    CASE WHEN regexp_full_match(trim(congestion_surcharge, ' '), '-?([0-9]+\.?[0-9]*|\.[0-9]+)')
        THEN TRY_CAST(congestion_surcharge AS DOUBLE) END AS congestion_surcharge,
    vendorid AS vendor_id,
    pulocationid AS pickup_location_id,
    dolocationid AS dropoff_location_id,
    tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime,
    year(pickup_datetime)::INTEGER AS year,
    month(pickup_datetime)::INTEGER AS month,
    CASE WHEN abs(total_amount) <= 1e9 THEN round(total_amount * 100)::BIGINT ELSE 0 END AS cents
FROM yellow_reissues
