WITH ingested AS (
    SELECT * FROM source_rows WHERE file_year IN (2019, 2020) AND file_month BETWEEN 1 AND 12
),
counted AS (SELECT * FROM ingested WHERE year IN (2019, 2020))
SELECT
    'trusted' AS layer, lower(taxi_type) || '_taxi' AS table_name, count(cents) AS n_rows,
    NULL::BIGINT AS total
FROM taxi_types LEFT JOIN ingested USING (taxi_type)
GROUP BY taxi_type
UNION ALL
SELECT 'trusted', 'zone_lookup_taxi', count(*), NULL
FROM zone_fields
WHERE fetched_on = (SELECT max(fetched_on) FROM zone_csv_lines)
UNION ALL
SELECT 'refined', 'payment_method_type', count(DISTINCT payment_code), count(payment_code)
FROM counted
UNION ALL
SELECT 'refined', 'passenger_taxi_type', 2, count(*) FROM counted
UNION ALL
SELECT
    'refined', 'pickup_time_span_taxi_type',
    count(DISTINCT (taxi_type, hour(pickup_datetime) // 3)), count(*)
FROM counted
UNION ALL
SELECT 'refined', 'trip_month_span_taxi_type', count(DISTINCT (taxi_type, month)), count(*)
FROM counted
