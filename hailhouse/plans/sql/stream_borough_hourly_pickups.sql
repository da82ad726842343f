SELECT
    date_trunc('hour', pickup_datetime) AS hour_start,
    coalesce(borough, 'Unknown') AS borough,
    count(*) AS trips
FROM reported_trips LEFT JOIN zone_lookup ON locationid = pickup_location_id
GROUP BY 1, 2
