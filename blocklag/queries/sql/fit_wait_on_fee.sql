WITH {{tx_waits}},
points AS (SELECT kind, ln(1 + fee / size) AS x, ln(wait_us / 1e6) AS y FROM tx_waits WHERE priced AND wait_us > 5),
lines AS (
    SELECT kind, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2
    FROM points
    GROUP BY kind
    HAVING count(*) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
)
SELECT p.kind, count(*) AS transactions, slope, intercept, r2
FROM points p LEFT JOIN lines l ON l.kind IS NOT DISTINCT FROM p.kind
GROUP BY ALL
