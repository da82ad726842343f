SELECT
    schema_name AS table_name,
    field.key AS column_name,
    CASE field.value ->> '$.type'
        WHEN 'integer' THEN if((field.value ->> '$.format') = 'int64', 'bigint', 'int')
        WHEN 'number' THEN 'double'
        WHEN 'boolean' THEN 'boolean'
        WHEN 'string' THEN if((field.value ->> '$.format') = 'date-time', 'timestamp_ntz', 'string')
        ELSE 'string'
    END AS data_type,
    column_name IN ('year', 'month')
        AND list_has_all(json_keys(properties), ['year', 'month']) AS is_partition
FROM (
    SELECT *, unnest(map_entries(properties::MAP(VARCHAR, JSON))) AS field
    FROM readable_schemas
    WHERE version_no = 1
)
