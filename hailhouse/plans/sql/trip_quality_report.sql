WITH judged AS (
    SELECT
        *,
        epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) AS micros,
        micros BETWEEN 1 AND 86400000000 AS good_duration,
        coalesce(trip_distance > 0 AND trip_distance <= 100, false) AS good_distance,
        coalesce(total_amount BETWEEN 0 AND 1000, false) AS good_total,
        coalesce(
            pickup_location_id IN (SELECT locationid FROM zone_lookup)
                AND dropoff_location_id IN (SELECT locationid FROM zone_lookup),
            false
        ) AS good_zones
    FROM source_rows
)
SELECT
    taxi_type, file_year, file_month, vendor_id,
    count(*) AS n_rows,
    count(*) FILTER (micros IS NULL) AS no_time,
    count(*) FILTER (NOT good_duration) AS bad_duration,
    count(*) FILTER (NOT good_distance) AS bad_distance,
    count(*) FILTER (NOT good_total) AS bad_total,
    count(*) FILTER (NOT good_zones) AS unknown_zone,
    count(*) FILTER (good_duration AND good_distance AND good_total AND good_zones) AS n_clean
FROM judged
GROUP BY ALL
