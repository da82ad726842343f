SELECT
    parts[2] AS table_name,
    TRY_CAST(parts[3][6:] AS INTEGER) AS year,
    TRY_CAST(parts[4][7:] AS INTEGER) AS month,
    count(*) AS n_files,
    sum(size_bytes)::BIGINT AS n_bytes,
    count(*) FILTER (size_bytes < 1048576) AS n_small,
    greatest(ceil(n_bytes / 262144000), 1)::BIGINT AS target_files,
    greatest(n_files - target_files, 0) AS excess_files
FROM (SELECT string_split(object_key, '/') AS parts, size_bytes FROM trusted_objects)
WHERE len(parts) = 5
    AND parts[1] = 'trusted'
    AND parts[2] <> ''
    AND regexp_full_match(parts[3], 'year=(\d{1,4}|__HIVE_DEFAULT_PARTITION__)')
    AND regexp_full_match(parts[4], 'month=(\d{1,4}|__HIVE_DEFAULT_PARTITION__)')
    AND ends_with(parts[5], '.parquet')
    AND parts[5][1] NOT IN ('.', '_')
GROUP BY table_name, year, month
