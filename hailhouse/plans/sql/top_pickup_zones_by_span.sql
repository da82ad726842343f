SELECT
    taxi_type,
    span,
    (row_number() OVER (
        PARTITION BY taxi_type, span ORDER BY count(*) DESC, pickup_location_id
    ))::INTEGER AS place,
    pickup_location_id AS location_id,
    zone_name,
    count(*) AS trips
FROM reported_trips LEFT JOIN zone_lookup ON locationid = pickup_location_id
WHERE pickup_location_id IS NOT NULL
GROUP BY taxi_type, span, pickup_location_id, zone_name
QUALIFY place <= 10
