WITH named AS (
    SELECT
        *,
        regexp_extract(object_key, 'green|yellow') AS dataset,
        TRY_CAST(object_key[-15:-12] AS INTEGER) AS file_year,
        TRY_CAST(object_key[-10:-9] AS INTEGER) AS file_month
    FROM landing_objects
    WHERE file_month BETWEEN 1 AND 12
),
published AS (
    SELECT * FROM named
    WHERE regexp_full_match(object_key, 'trip data/(green|yellow)_tripdata_\d{4}-\d\d\.parquet')
),
landed AS (
    SELECT * FROM named
    WHERE regexp_full_match(object_key, 'raw/(green|yellow)_taxi/trip_\d{4}_\d\d\.parquet')
)
SELECT
    dataset, file_year, file_month,
    CASE
        WHEN landed.object_key IS NULL THEN 'new'
        WHEN published.object_key IS NULL THEN 'orphan'
        WHEN published.size_bytes <> landed.size_bytes THEN 'stale'
        WHEN published.modified_at > landed.modified_at THEN 'stale'
        ELSE 'landed'
    END AS status,
    published.size_bytes AS source_bytes,
    landed.size_bytes AS raw_bytes,
    if(status = 'new', source_bytes, 0) AS bytes_to_copy
FROM published FULL JOIN landed USING (dataset, file_year, file_month)
