-- The requests for trip files with their defaults filled in, and their first error.
SELECT
    request_id,
    dataset,
    coalesce(year_data, '2020') AS year_text,
    coalesce(month_interval, '1-2') AS months,
    TRY_CAST(split_part(months, '-', 1) AS INTEGER) AS first_month,
    TRY_CAST(split_part(months, '-', 2) AS INTEGER) AS last_month,
    CASE
        WHEN dataset NOT IN ('green', 'yellow') THEN 'bad_dataset'
        WHEN NOT regexp_full_match(year_text, '[0-9]{4}') THEN 'bad_year'
        WHEN NOT regexp_full_match(months, '[0-9]{1,2}-[0-9]{1,2}') THEN 'bad_interval'
        WHEN first_month < 1 OR first_month > last_month OR last_month > 12 THEN 'bad_interval'
    END AS error
FROM ingest_requests
WHERE dataset <> 'zone_lookup'
