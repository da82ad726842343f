WITH both_sides AS (
    SELECT *, false AS is_reissued FROM source_rows WHERE taxi_type = 'Yellow'
    UNION ALL BY NAME
    SELECT *, true AS is_reissued FROM reissued_rows
)
SELECT
    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    fare_amount, tip_amount, total_amount,
    CASE
        WHEN NOT is_reissued THEN 'kept'
        WHEN bool_and(is_reissued) OVER same_key THEN 'inserted'
        ELSE 'replaced'
    END AS action
FROM both_sides
WINDOW same_key AS (
    PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
)
QUALIFY is_reissued OR NOT bool_or(is_reissued) OVER same_key
