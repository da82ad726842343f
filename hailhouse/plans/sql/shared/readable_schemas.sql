-- The submitted definitions that are JSON objects holding a 'properties' object.
SELECT schema_name, version_no, document, document -> '$.properties' AS properties
FROM (SELECT *, TRY_CAST(definition AS JSON) AS document FROM schema_versions)
WHERE json_type(document, '$.properties') = 'OBJECT'
