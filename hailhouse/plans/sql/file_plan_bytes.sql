SELECT
    dataset,
    count(*) AS n_objects,
    sum(size_bytes)::BIGINT AS n_bytes,
    if(n_bytes > 0 AND n_bytes < 1048576, 2, n_bytes // 262144000 + 1) AS n_files
FROM (VALUES ('green'), ('yellow'), ('zone_lookup')) AS datasets (dataset)
JOIN landing_objects ON starts_with(object_key, 'raw/' || dataset || '_taxi/')
GROUP BY dataset
