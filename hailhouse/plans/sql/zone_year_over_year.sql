SELECT
    pickup_location_id AS location_id,
    month,
    count(*) FILTER (year = 2019) AS trips_2019,
    count(*) FILTER (year = 2020) AS trips_2020,
    (trips_2020 - trips_2019) / nullif(trips_2019, 0) AS growth,
    avg((taxi_type = 'Green')::INTEGER) FILTER (year = 2019) AS green_share_2019,
    avg((taxi_type = 'Green')::INTEGER) FILTER (year = 2020) AS green_share_2020
FROM reported_trips
GROUP BY pickup_location_id, month
