WITH calendar AS (
    SELECT locationid AS pickup_location_id, DATE '2019-01-01' + unnest(range(731))::INTEGER AS pickup_date
    FROM zone_lookup
)
SELECT
    pickup_location_id AS location_id,
    pickup_date,
    count(year) AS trips,
    if(
        pickup_date >= DATE '2019-01-07',
        sum(count(year)) OVER (PARTITION BY location_id ORDER BY pickup_date ROWS 6 PRECEDING) / 7,
        NULL
    ) AS mean_7d
FROM calendar LEFT JOIN reported_trips USING (pickup_location_id, pickup_date)
GROUP BY pickup_location_id, pickup_date
