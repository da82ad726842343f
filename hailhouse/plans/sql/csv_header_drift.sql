WITH sides AS (
    SELECT
        file_name,
        [
            CASE name
                WHEN 'vendorid' THEN 'vendor_id'
                WHEN 'ratecodeid' THEN 'rate_code_id'
                WHEN 'pulocationid' THEN 'pickup_location_id'
                WHEN 'dolocationid' THEN 'dropoff_location_id'
                ELSE regexp_replace(name, '^[lt]pep_', '')
            END
            FOR name IN [lower(trim(part, ' ')) FOR part IN string_split(line, ',')] IF name <> ''
        ] AS found,
        [name FOR name IN json_keys(properties) IF name NOT IN ('year', 'month')] AS expected
    FROM trip_csv_lines JOIN readable_schemas ON schema_name = dataset || '_taxi'
    WHERE line_no = 1 AND version_no = 1
),
names AS (SELECT *, unnest(list_distinct(found || expected)) AS column_name FROM sides),
sizes AS (
    SELECT file_name, count(*) FILTER (line_no <> 1 AND line <> '') AS n_lines
    FROM trip_csv_lines
    GROUP BY file_name
)
SELECT
    file_name, column_name,
    if(list_contains(found, column_name), 'unexpected', 'missing') AS drift, n_lines
FROM names JOIN sizes USING (file_name)
WHERE list_contains(found, column_name) <> list_contains(expected, column_name)
