SELECT table_name, year, month, count(*) AS n_rows
FROM (
    SELECT lower(taxi_type) || '_taxi' AS table_name, year, month FROM source_rows
    UNION ALL
    SELECT 'zone_lookup_taxi', 2021, 1 FROM zone_lookup
)
GROUP BY ALL
