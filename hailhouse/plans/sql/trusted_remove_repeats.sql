SELECT
    vendorid AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime, pulocationid AS pickup_location_id,
    dolocationid AS dropoff_location_id, total_amount,
    first_file[1] AS file_year, first_file[2] AS file_month, copies
FROM (
    SELECT
        * EXCLUDE (file_year, file_month),
        min([file_year, file_month]) AS first_file,
        count(*) AS copies
    FROM yellow_trips
    GROUP BY ALL
)
