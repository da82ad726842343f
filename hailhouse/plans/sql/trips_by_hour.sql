SELECT
    taxi_type, hour, count(*) AS trips, span,
    (sum(count(*)) OVER (PARTITION BY taxi_type, span))::BIGINT AS span_total
FROM reported_trips
GROUP BY taxi_type, hour, span
