SELECT
    taxi_type, year, month,
    count(*) AS n_rows,
    min(pickup_datetime) AS first_pickup,
    max(pickup_datetime) AS last_pickup,
    sum(cents)::BIGINT AS total_cents
FROM source_rows
GROUP BY ALL
