SELECT total AS total_passenger, taxi_type
FROM core_marts
WHERE mart = 'passenger_taxi_type'
