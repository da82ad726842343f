-- The four fields of each data line of the zone file, unquoted.
SELECT
    fetched_on,
    line_no,
    nullif(fields[1], '') AS id_text,
    nullif(fields[2], '') AS borough,
    nullif(fields[3], '') AS zone,
    nullif(fields[4], '') AS service_zone
FROM (
    SELECT
        *,
        [
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM zone_csv_lines
    WHERE line_no <> 1 AND line <> ''
)
