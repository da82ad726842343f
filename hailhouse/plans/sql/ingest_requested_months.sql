SELECT
    dataset, file_year, file_month, raw_key,
    if(count(taxi_type) > 0, 'copied', 'absent') AS status,
    count(taxi_type) AS n_rows
FROM (SELECT DISTINCT dataset, file_year, file_month, raw_key FROM requested_files)
LEFT JOIN (SELECT lower(taxi_type) AS dataset, * FROM source_rows)
    USING (dataset, file_year, file_month)
GROUP BY dataset, file_year, file_month, raw_key
UNION ALL
-- The latest delivery of the zone file, whose header counts as a line even if it was lost.
SELECT
    'zone_lookup', NULL, NULL, 'raw/zone_lookup_taxi/zone_lookup.csv',
    if(count(*) > 0, 'copied', 'absent'),
    if(count(*) > 0, 1 + count(*) FILTER (line_no <> 1), 0)
FROM zone_csv_lines
WHERE fetched_on = (SELECT max(fetched_on) FROM zone_csv_lines)
HAVING EXISTS (SELECT 1 FROM ingest_requests WHERE dataset = 'zone_lookup')
