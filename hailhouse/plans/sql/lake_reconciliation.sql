SELECT
    taxi_type,
    count(cents) AS source_rows,
    count(cents) AS trusted_rows,
    count(cents) - count(year) AS no_pickup,
    count(*) FILTER (year NOT IN (2019, 2020)) AS other_years,
    count(*) FILTER (year IN (2019, 2020)) AS passenger_mart,
    passenger_mart AS span_mart,
    passenger_mart AS month_mart,
    count(*) FILTER (year IN (2019, 2020) AND payment_code IS NULL) AS no_payment_code
FROM taxi_types LEFT JOIN source_rows USING (taxi_type)
GROUP BY taxi_type
