-- The n-th reversal of a trip and amount cancels its n-th charge.
WITH numbered AS (
    SELECT
        taxi_type, year, month,
        (vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
            abs(total_amount)) AS bill,
        coalesce(total_amount < 0, false) AS is_reversal,
        row_number() OVER (PARTITION BY taxi_type, bill, is_reversal) AS nth
    FROM source_rows
),
paired AS (SELECT *, count(*) OVER (PARTITION BY taxi_type, bill, nth) = 2 AS is_paired FROM numbered)
SELECT
    taxi_type, year, month,
    count(*) AS n_rows,
    count(*) FILTER (is_reversal) AS reversals,
    count(*) FILTER (is_paired AND NOT is_reversal) AS cancelled,
    count(*) FILTER (NOT is_paired AND NOT is_reversal) AS net_trips
FROM paired
GROUP BY taxi_type, year, month
