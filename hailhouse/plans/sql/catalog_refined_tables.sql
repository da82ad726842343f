SELECT
    taxi_type,
    span,
    count(*)::INTEGER AS total,
    (sum(count(*)) OVER (PARTITION BY taxi_type))::INTEGER AS total_passenger,
    total / total_passenger AS share
FROM reported_trips
GROUP BY taxi_type, span
