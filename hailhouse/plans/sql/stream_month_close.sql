SELECT
    year, month,
    count(*) FILTER ((file_year - year) * 12 + file_month - month <= 1) AS trips,
    count(*) - trips AS too_late,
    (SELECT max(file_year * 12 + file_month) FROM yellow_trips) >= year * 12 + month + 2 AS closed
FROM source_rows
WHERE taxi_type = 'Yellow' AND year IS NOT NULL
GROUP BY year, month
