WITH bad_values AS (
    SELECT file_name, line_no, string_agg(name, ',' ORDER BY place) AS bad_columns
    FROM csv_cells
    WHERE field <> '' AND CASE
        WHEN name IN (
            'vendorid', 'ratecodeid', 'pulocationid', 'dolocationid', 'passenger_count',
            'payment_type', 'trip_type'
        ) THEN as_integer IS NULL
        WHEN name IN ('trip_distance', 'extra', 'mta_tax') THEN as_double IS NULL
        WHEN regexp_matches(name, '_(amount|surcharge|fee)$') THEN as_double IS NULL
        WHEN ends_with(name, '_datetime') THEN as_time IS NULL
    END
    GROUP BY ALL
)
SELECT file_name, line_no, coalesce(shape_fault, 'bad_value') AS reason, bad_columns, line
FROM csv_data_lines LEFT JOIN bad_values USING (file_name, line_no)
WHERE shape_fault IS NOT NULL OR bad_columns IS NOT NULL
