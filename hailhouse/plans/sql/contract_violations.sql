WITH numbers AS (
    SELECT
        lower(taxi_type) || '_trips' AS table_name,
        unnest(['rate_code_id', 'passenger_count', 'payment_type']) AS column_name,
        unnest([ratecodeid, passenger_count, payment_type]) AS value
    FROM source_rows
    UNION ALL
    SELECT
        'yellow_reissues',
        unnest(['rate_code_id', 'passenger_count']),
        unnest([ratecodeid, passenger_count])
    FROM yellow_reissues
),
texts AS (
    SELECT
        unnest(['payment_type', 'congestion_surcharge']) AS column_name,
        unnest(['-?[0-9]{1,9}', '-?([0-9]+\.?[0-9]*|\.[0-9]+)']) AS form,
        coalesce(trim(unnest([payment_type, congestion_surcharge]), ' '), '') AS value
    FROM yellow_reissues
),
verdicts AS (
    SELECT
        table_name,
        column_name,
        CASE
            WHEN value IS NULL THEN 'missing'
            WHEN TRY_CAST(trunc(value) AS INTEGER) IS NULL THEN 'bad'
            WHEN trunc(value) <> value THEN 'truncated'
            ELSE 'fine'
        END AS verdict
    FROM numbers
    UNION ALL
    SELECT
        'yellow_reissues',
        column_name,
        if(value = '', 'missing', if(regexp_full_match(value, form), 'fine', 'bad'))
    FROM texts
    UNION ALL
    SELECT
        lower(taxi_type) || '_trips',
        unnest(['pickup_datetime', 'congestion_surcharge']),
        if(unnest([pickup_datetime IS NULL, congestion_surcharge IS NULL]), 'missing', 'fine')
    FROM source_rows
    UNION ALL
    SELECT 'yellow_reissues', 'pickup_datetime', if(tpep_pickup_datetime IS NULL, 'missing', 'fine')
    FROM yellow_reissues
),
watched AS (
    SELECT
        table_name,
        unnest([
            'pickup_datetime', 'rate_code_id', 'passenger_count', 'payment_type',
            'congestion_surcharge'
        ]) AS column_name
    FROM (VALUES ('green_trips'), ('yellow_trips'), ('yellow_reissues')) AS sources (table_name)
)
SELECT
    table_name,
    column_name,
    count(verdict) AS n_rows,
    count(*) FILTER (verdict = 'missing') AS n_missing,
    count(*) FILTER (verdict = 'bad') AS n_bad,
    count(*) FILTER (verdict = 'truncated') AS n_truncated
FROM watched LEFT JOIN verdicts USING (table_name, column_name)
GROUP BY ALL
