-- The zones that are clustered, with their shares of trips by three-hour span.
SELECT
    pulocationid,
    len(spans) AS trips,
    [len([s FOR s IN spans IF s = block]) / len(spans) FOR block IN range(8)] AS profile
FROM (SELECT pulocationid, list(hour // 3) AS spans FROM reported_trips GROUP BY pulocationid)
WHERE pulocationid IS NOT NULL AND len(spans) >= 20
