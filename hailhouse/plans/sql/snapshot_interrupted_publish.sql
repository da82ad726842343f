SELECT
    stage, taxi_type, version,
    (count(year) FILTER (version = 1 OR file_year <= 2019))::INTEGER AS total_passenger
FROM (
    SELECT taxi_type, unnest(['before', 'stopped', 'retried']) AS stage, unnest([0, 0, 1]) AS version
    FROM taxi_types
)
LEFT JOIN reported_trips USING (taxi_type)
GROUP BY stage, taxi_type, version
