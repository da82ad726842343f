SELECT taxi_type, pickup_date, count(*) AS trips, sum(cents)::BIGINT AS total_cents
FROM reported_trips
WHERE pickup_date BETWEEN DATE '2019-12-01' AND DATE '2020-04-30'
GROUP BY ALL
