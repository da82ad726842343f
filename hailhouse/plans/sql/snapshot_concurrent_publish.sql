SELECT
    'pickups_' || year AS run,
    1 AS run_versions,
    2 AS table_versions,
    span,
    count(*)::INTEGER AS total,
    taxi_type,
    span[:2] AS timeslot
FROM reported_trips
GROUP BY ALL
