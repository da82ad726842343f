-- Each field of the well-shaped lines, read as every type that it is written as.
SELECT
    *,
    CASE WHEN regexp_full_match(field, '-?[0-9]{1,9}')
        THEN TRY_CAST(field AS INTEGER) END AS as_integer,
    CASE WHEN regexp_full_match(field, '-?([0-9]+\.?[0-9]*|\.[0-9]+)')
        THEN TRY_CAST(field AS DOUBLE) END AS as_double,
    CASE WHEN strftime(try_strptime(field, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = field
        AND length(field) = 19 AND field NOT LIKE '0000%'
        THEN TRY_CAST(field AS TIMESTAMP) END AS as_time
FROM (
    SELECT
        file_name, dataset, line_no,
        generate_subscripts(names, 1) AS place, unnest(names) AS name, unnest(fields) AS field
    FROM csv_data_lines
    WHERE shape_fault IS NULL
)
