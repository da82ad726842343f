SELECT
    request_id,
    file_year,
    file_month,
    printf('trip data/%s_tripdata_%s-%02d.parquet', dataset, year_text, file_month) AS source_key,
    raw_key,
    error
FROM requested_files
UNION ALL BY NAME
SELECT request_id, error FROM checked_requests WHERE error IS NOT NULL
UNION ALL BY NAME
SELECT request_id, 'raw/zone_lookup_taxi/zone_lookup.csv' AS raw_key
FROM ingest_requests
WHERE dataset = 'zone_lookup'
