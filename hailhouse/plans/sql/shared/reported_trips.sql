-- The rows picked up in the reporting years, with their labels and durations.
SELECT
    *,
    pickup_datetime::DATE AS pickup_date,
    hour(pickup_datetime)::INTEGER AS hour,
    printf('%02d-%02d', hour // 3 * 3, hour // 3 * 3 + 2) AS span,
    monthname(pickup_datetime) AS month_name,
    CASE payment_code
        WHEN 1 THEN 'Credit card'
        WHEN 2 THEN 'Cash'
        WHEN 3 THEN 'No charge'
        WHEN 4 THEN 'Dispute'
        WHEN 5 THEN 'Other'
    END AS payment_label,
    (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 1000000 AS seconds
FROM source_rows
WHERE year IN (2019, 2020)
