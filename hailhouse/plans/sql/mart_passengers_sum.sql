SELECT
    taxi_type,
    coalesce(sum(riders), 0)::BIGINT AS passengers,
    count(year) AS trips,
    count(year) - count(riders) AS trips_unknown
FROM taxi_types LEFT JOIN reported_trips USING (taxi_type)
GROUP BY taxi_type
