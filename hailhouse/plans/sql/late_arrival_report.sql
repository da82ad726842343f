SELECT
    taxi_type, file_year, file_month,
    (file_year - year) * 12 + file_month - month AS months_late,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY taxi_type, file_year, file_month) AS share
FROM source_rows
GROUP BY taxi_type, file_year, file_month, months_late
