WITH years AS (SELECT taxi_type, unnest([2019, 2020]) AS file_year FROM taxi_types),
files AS (
    SELECT taxi_type, file_year, file_month, count(cents) AS n_rows
    FROM (SELECT *, unnest(range(1, 13))::INTEGER AS file_month FROM years)
    LEFT JOIN source_rows USING (taxi_type, file_year, file_month)
    GROUP BY ALL
),
compared AS (
    SELECT files.*, avg(earlier.n_rows) AS usual_rows
    FROM files
    LEFT JOIN files AS earlier
        ON earlier.taxi_type = files.taxi_type
        AND earlier.n_rows > 0
        AND (files.file_year - earlier.file_year) * 12 + files.file_month - earlier.file_month
            BETWEEN 1 AND 3
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN n_rows = 0 THEN 'missing'
        WHEN 2 * n_rows < usual_rows THEN 'low'
        WHEN n_rows > 2 * usual_rows THEN 'high'
        ELSE 'usual'
    END AS status
FROM compared
