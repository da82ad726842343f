WITH kept AS (
    SELECT * FROM reported_trips
    WHERE epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) BETWEEN 1 AND 86400000000
),
levels AS (
    SELECT *, sum(step) OVER (PARTITION BY taxi_type ORDER BY moment) AS under_way
    FROM (
        SELECT taxi_type, pickup_datetime AS moment, 1 AS step FROM kept
        UNION ALL
        SELECT taxi_type, dropoff_datetime, -1 FROM kept
    )
)
SELECT taxi_type, moment::DATE AS pickup_date, under_way::BIGINT AS peak_trips, moment AS peak_at
FROM levels
WHERE step = 1
QUALIFY row_number() OVER (PARTITION BY taxi_type, pickup_date ORDER BY under_way DESC, moment) = 1
