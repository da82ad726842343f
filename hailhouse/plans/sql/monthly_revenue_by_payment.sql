SELECT
    taxi_type, year, month, payment_code,
    count(*) AS trips,
    sum(if(abs(fare_amount) <= 1e9, round(fare_amount * 100), 0)::BIGINT)::BIGINT AS fare_cents,
    sum(if(abs(tip_amount) <= 1e9, round(tip_amount * 100), 0)::BIGINT)::BIGINT AS tip_cents,
    sum(cents)::BIGINT AS total_cents,
    if(fare_cents > 0, tip_cents / fare_cents, NULL) AS tip_rate
FROM reported_trips
GROUP BY taxi_type, year, month, payment_code
