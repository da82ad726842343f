WITH dated AS (
    SELECT
        pickup_location_id AS location_id,
        (SELECT max(fetched_on) FROM zone_csv_lines WHERE fetched_on <= pickup_date) AS fetched_on
    FROM reported_trips
)
SELECT fetched_on, borough, count(*) AS trips
FROM dated LEFT JOIN delivered_zones USING (fetched_on, location_id)
GROUP BY ALL
