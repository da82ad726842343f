-- What the sketches of distinct trips and routes estimate.
SELECT
    taxi_type, year, month,
    count(*) AS n_rows,
    count(DISTINCT (vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid))
        AS distinct_trips,
    count(DISTINCT (pulocationid, dolocationid))
        FILTER (pulocationid IS NOT NULL AND dolocationid IS NOT NULL) AS distinct_routes
FROM reported_trips
GROUP BY taxi_type, year, ROLLUP (month)
