SELECT
    taxi_type, payment_code, year, month, hour,
    count(*) AS trips, coalesce(sum(riders), 0)::BIGINT AS passengers
FROM reported_trips
GROUP BY ALL
