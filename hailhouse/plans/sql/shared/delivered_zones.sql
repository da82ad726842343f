-- The first line of each valid id in each delivery.
SELECT fetched_on, TRY_CAST(id_text AS INTEGER) AS location_id, borough, zone, service_zone
FROM zone_fields
WHERE regexp_full_match(id_text, '[0-9]{1,9}')
QUALIFY row_number() OVER (PARTITION BY fetched_on, location_id ORDER BY line_no) = 1
