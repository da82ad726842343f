SELECT
    location_id, borough, zone, service_zone,
    year(fetched_on)::INTEGER AS year, month(fetched_on)::INTEGER AS month
FROM delivered_zones
WHERE fetched_on = (SELECT max(fetched_on) FROM zone_csv_lines WHERE fetched_on < DATE '2020-01-01')
