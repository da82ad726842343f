-- One row for each month of a valid request for trip files.
SELECT
    *,
    TRY_CAST(year_text AS INTEGER) AS file_year,
    printf('raw/%s_taxi/trip_%s_%02d.parquet', dataset, year_text, file_month) AS raw_key
FROM (
    SELECT *, unnest(range(first_month, last_month + 1))::INTEGER AS file_month
    FROM checked_requests
    WHERE error IS NULL
)
