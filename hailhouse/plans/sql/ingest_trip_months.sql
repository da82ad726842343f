WITH years AS (SELECT taxi_type, unnest([2019, 2020]) AS file_year FROM taxi_types),
requested AS (SELECT *, unnest(range(1, 13))::INTEGER AS file_month FROM years)
SELECT
    lower(taxi_type) AS dataset,
    file_year,
    file_month,
    printf('raw/%s_taxi/trip_%d_%02d.parquet', dataset, file_year, file_month) AS raw_key,
    if(count(cents) > 0, 'copied', 'absent') AS status,
    count(cents) AS n_rows
FROM requested LEFT JOIN source_rows USING (taxi_type, file_year, file_month)
GROUP BY taxi_type, file_year, file_month
