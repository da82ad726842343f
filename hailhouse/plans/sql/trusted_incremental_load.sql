SELECT
    year, month,
    count(*) FILTER (NOT (file_year = 2020 AND file_month IN (10, 11, 12))) AS rows_before,
    count(*) AS rows_after,
    sum(cents)::BIGINT AS total_cents
FROM source_rows
WHERE taxi_type = 'Yellow'
GROUP BY year, month
