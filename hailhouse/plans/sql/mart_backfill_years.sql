SELECT year, taxi_type, count(cents)::INTEGER AS total_passenger
FROM (SELECT taxi_type, unnest(range(2017, 2023))::INTEGER AS year FROM taxi_types)
LEFT JOIN source_rows USING (taxi_type, year)
GROUP BY ALL
