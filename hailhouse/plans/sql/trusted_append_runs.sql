SELECT
    year, month,
    count(*) FILTER (file_year <= 2019) AS rows_first,
    rows_first + count(*) AS rows_second
FROM source_rows
WHERE taxi_type = 'Green'
GROUP BY year, month
