-- The fares whose percentiles are estimated.
SELECT taxi_type, span, list(fare_amount ORDER BY fare_amount) AS fares
FROM reported_trips
WHERE fare_amount > 0 AND isfinite(fare_amount)
GROUP BY taxi_type, span
