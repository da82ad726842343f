WITH requested AS (
    SELECT file_year, unnest(range(1, 13))::INTEGER AS file_month
    FROM (VALUES (2019), (2020), (2021)) AS years (file_year)
),
landed AS (
    SELECT file_year, file_month, count(*) AS n_first
    FROM yellow_trips
    WHERE file_year = 2019 OR (file_year = 2020 AND file_month <= 6)
    GROUP BY ALL
),
offered AS (SELECT file_year, file_month, count(*) AS n_second FROM yellow_reissues GROUP BY ALL)
SELECT
    file_year,
    file_month,
    CASE WHEN n_first > 0 THEN 'skipped' WHEN n_second > 0 THEN 'copied' ELSE 'absent' END AS status,
    coalesce(n_first, n_second, 0) AS n_rows
FROM requested
LEFT JOIN landed USING (file_year, file_month)
LEFT JOIN offered USING (file_year, file_month)
