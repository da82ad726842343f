SELECT
    version, span, count(*)::INTEGER AS total, taxi_type, span[1:2] AS timeslot,
    version = 2 AS is_current
FROM (SELECT *, unnest([0, 1, 2]) AS version FROM reported_trips)
WHERE version = 2 OR file_year <= 2019 OR (version = 1 AND file_year = 2020 AND file_month <= 6)
GROUP BY version, taxi_type, span
