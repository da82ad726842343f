-- The four core marts, stacked.
SELECT
    'payment_method_type' AS mart, NULL::VARCHAR AS taxi_type, payment_label AS label,
    count(*)::INTEGER AS total
FROM reported_trips
WHERE payment_code IS NOT NULL
GROUP BY payment_code, payment_label
UNION ALL
SELECT 'passenger_taxi_type', taxi_type, NULL, count(year)::INTEGER
FROM taxi_types LEFT JOIN reported_trips USING (taxi_type)
GROUP BY taxi_type
UNION ALL
SELECT 'pickup_time_span_taxi_type', taxi_type, span, count(*)::INTEGER
FROM reported_trips
GROUP BY taxi_type, span
UNION ALL
SELECT 'trip_month_span_taxi_type', taxi_type, month_name, count(*)::INTEGER
FROM reported_trips
GROUP BY taxi_type, month_name
