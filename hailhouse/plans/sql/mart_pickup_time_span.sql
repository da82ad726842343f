SELECT span, count(*)::INTEGER AS total, taxi_type, span[1:2] AS timeslot
FROM reported_trips
GROUP BY taxi_type, span
