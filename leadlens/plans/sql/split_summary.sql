-- Sizes, shares and conversion rates of the stratified 80/20 split, fixed by its class quotas.
WITH k AS (SELECT converted AS c, count(*) AS nc FROM leads GROUP BY converted),
t AS (SELECT sum(nc) AS n, CAST(ceil(sum(nc) / 5.0) AS BIGINT) AS t FROM k),
b AS (SELECT c, nc, (t * nc) // n AS base, (t * nc) % n AS rem FROM k, t),
extra AS (SELECT c, row_number() OVER (ORDER BY rem DESC, c ASC) <= (SELECT t FROM t) - (SELECT sum(base) FROM b) AS gets FROM b),
q AS (SELECT b.c, b.nc, b.base + CASE WHEN gets THEN 1 ELSE 0 END AS test FROM b JOIN extra USING (c))
SELECT 'test' AS split, CAST(sum(test) AS BIGINT) AS rows, sum(test) / (SELECT n FROM t) AS share, sum(test * c) / sum(test) AS conversion_rate FROM q
UNION ALL
SELECT 'train', CAST(sum(nc - test) AS BIGINT), sum(nc - test) / (SELECT n FROM t), sum((nc - test) * c) / sum(nc - test) FROM q
