SELECT 'raw/zone_lookup_taxi/zone_lookup.csv' AS raw_key, line
FROM zone_csv_lines
WHERE fetched_on = (SELECT min(fetched_on) FROM zone_csv_lines)
