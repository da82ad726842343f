SELECT
    version, restored_from,
    (count(year) FILTER (version = 1 OR file_year <= 2019))::INTEGER AS total_passenger,
    taxi_type
FROM (
    SELECT taxi_type, unnest([0, 1, 2]) AS version, unnest([NULL, NULL, 0]) AS restored_from
    FROM taxi_types
)
LEFT JOIN reported_trips USING (taxi_type)
GROUP BY version, restored_from, taxi_type
