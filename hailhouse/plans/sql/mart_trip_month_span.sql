SELECT month_name AS span, count(*)::INTEGER AS count, month, taxi_type
FROM reported_trips
GROUP BY taxi_type, month, month_name
