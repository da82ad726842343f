-- Each non-empty line below a header, split like its header, with any fault of its shape.
SELECT
    body.*,
    [lower(trim(name, ' ')) FOR name IN string_split(head.line, ',')] AS names,
    [trim(field, ' ') FOR field IN string_split(body.line, ',')] AS fields,
    CASE
        WHEN head.line IS NULL THEN 'no_header'
        WHEN head.line = body.line THEN 'repeated_header'
        WHEN len(names) <> len(fields) THEN 'field_count'
    END AS shape_fault
FROM trip_csv_lines AS body
LEFT JOIN trip_csv_lines AS head ON head.file_name = body.file_name AND head.line_no = 1
WHERE body.line_no <> 1 AND body.line <> ''
