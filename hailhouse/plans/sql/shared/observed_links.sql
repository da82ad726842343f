-- The links that the fastest connections are chained from.
SELECT pulocationid, dolocationid, (sum(seconds) // count(*))::BIGINT AS seconds
FROM reported_trips
WHERE seconds BETWEEN 60 AND 10800 AND pulocationid <> dolocationid
GROUP BY pulocationid, dolocationid
HAVING count(*) >= 3
