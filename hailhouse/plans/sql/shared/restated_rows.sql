-- The source rows after each reissued file has replaced its first edition.
SELECT * FROM source_rows ANTI JOIN reissued_rows USING (taxi_type, file_year, file_month)
UNION ALL BY NAME
SELECT * FROM reissued_rows
