WITH sizing AS (SELECT (count(*) + 99) // 100 AS file_rows FROM yellow_trips)
SELECT
    year, month,
    count(*) AS n_rows,
    (count(*) - 1) // (SELECT file_rows FROM sizing) + 1 AS n_files,
    least(count(*), (SELECT file_rows FROM sizing)) AS max_file_rows
FROM source_rows
WHERE taxi_type = 'Yellow'
GROUP BY year, month
