WITH editions AS (
    SELECT false AS is_new, *
    FROM source_rows SEMI JOIN yellow_reissues USING (file_year, file_month)
    WHERE taxi_type = 'Yellow'
    UNION ALL BY NAME
    SELECT true AS is_new, * FROM reissued_rows
),
records AS (
    SELECT
        file_year, file_month,
        (vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id)
            AS trip,
        count(*) FILTER (NOT is_new) AS n_old,
        count(*) FILTER (is_new) AS n_new
    FROM editions
    GROUP BY
        file_year, file_month, trip, riders, trip_distance, rate_code_id, payment_code, fare_amount,
        extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
        congestion_surcharge
),
trips AS (
    SELECT
        file_year, file_month,
        sum(least(n_old, n_new)) AS same,
        sum(greatest(n_old - n_new, 0)) AS only_old,
        sum(greatest(n_new - n_old, 0)) AS only_new
    FROM records
    GROUP BY file_year, file_month, trip
)
SELECT
    file_year, file_month,
    sum(same + only_old)::BIGINT AS rows_before,
    sum(same + only_new)::BIGINT AS rows_after,
    sum(same)::BIGINT AS unchanged,
    sum(least(only_old, only_new))::BIGINT AS corrected,
    sum(greatest(only_old - only_new, 0))::BIGINT AS dropped,
    sum(greatest(only_new - only_old, 0))::BIGINT AS added
FROM trips
GROUP BY file_year, file_month
