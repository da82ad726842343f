-- Each taxi type's least-squares problem: what a fare is charged for, and the fare.
SELECT taxi_type, list([1, trip_distance, seconds / 60]) AS inputs, list(fare_amount) AS fares
FROM measured_rides
WHERE ratecodeid = 1 AND fare_amount > 0 AND fare_amount <= 500
GROUP BY taxi_type
