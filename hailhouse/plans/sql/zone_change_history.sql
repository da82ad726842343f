WITH deliveries AS (
    SELECT
        fetched_on,
        row_number() OVER (ORDER BY fetched_on) AS delivery_no,
        lead(fetched_on) OVER (ORDER BY fetched_on) AS next_delivery
    FROM (SELECT DISTINCT fetched_on FROM zone_csv_lines)
),
runs AS (
    SELECT
        *,
        delivery_no - row_number() OVER (
            PARTITION BY location_id, borough, zone, service_zone ORDER BY fetched_on
        ) AS run
    FROM delivered_zones JOIN deliveries USING (fetched_on)
)
SELECT
    location_id,
    min(fetched_on) AS valid_from,
    last(next_delivery ORDER BY fetched_on) AS valid_to,
    borough, zone, service_zone
FROM runs
GROUP BY location_id, borough, zone, service_zone, run
