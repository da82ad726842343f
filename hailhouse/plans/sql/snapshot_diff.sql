WITH counts AS (
    SELECT
        version,
        if(
            payment_code BETWEEN 1 AND 5,
            ['Credit card', 'Cash', 'No charge', 'Dispute', 'Other'][payment_code],
            NULL
        ) AS payment_type,
        count(*)::INTEGER AS total_payment
    FROM (
        SELECT 0 AS version, payment_code, year FROM source_rows
        UNION ALL
        SELECT 1, payment_code, year FROM restated_rows
    )
    WHERE year IN (2019, 2020) AND payment_code IS NOT NULL
    GROUP BY version, payment_code
),
earlier AS (SELECT payment_type, total_payment FROM counts WHERE version = 0),
later AS (SELECT payment_type, total_payment FROM counts WHERE version = 1)
SELECT 'removed' AS change, * FROM (FROM earlier EXCEPT ALL FROM later)
UNION ALL
SELECT 'added', * FROM (FROM later EXCEPT ALL FROM earlier)
