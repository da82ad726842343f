WITH states AS (
    SELECT 'before' AS state, year, month, cents FROM source_rows WHERE taxi_type = 'Yellow'
    UNION ALL
    SELECT 'added', year, month, cents FROM reissued_rows
    UNION ALL
    SELECT 'after', year, month, cents FROM restated_rows WHERE taxi_type = 'Yellow'
)
SELECT
    year, month,
    count(*) FILTER (state = 'before') AS rows_before,
    count(*) FILTER (state <> 'after') - count(*) FILTER (state = 'after') AS rows_removed,
    count(*) FILTER (state = 'added') AS rows_added,
    count(*) FILTER (state = 'after') AS rows_after,
    coalesce(sum(cents) FILTER (state = 'after'), 0)::BIGINT AS total_cents
FROM states
GROUP BY year, month
