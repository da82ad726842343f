SELECT
    CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+')
        THEN TRY_CAST(id_text AS INTEGER) END AS location_id,
    borough,
    zone,
    service_zone,
    year(fetched_on)::INTEGER AS year,
    month(fetched_on)::INTEGER AS month
FROM zone_fields
