WITH counts AS (
    SELECT taxi_type, month, version, count(*)::INTEGER AS new_count
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS version FROM reported_trips)
    WHERE version = 3 OR [file_year, file_month] <= [[2019, 6], [2019, 12], [2020, 6]][version + 1]
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(new_count) OVER (PARTITION BY taxi_type, month ORDER BY version) AS old_count
    FROM counts
)
SELECT
    taxi_type, month, version, if(old_count IS NULL, 'insert', 'update') AS change,
    old_count, new_count
FROM steps
WHERE old_count IS DISTINCT FROM new_count
