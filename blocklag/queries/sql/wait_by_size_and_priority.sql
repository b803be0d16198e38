WITH {{tx_waits}},
banded AS (
    SELECT
        *,
        CASE WHEN size < 350 THEN 'small' WHEN size < 10000 THEN 'avg' ELSE 'large' END AS by_size,
        CASE WHEN priority < 1e6 THEN 'low' WHEN priority < 1e8 THEN 'mid' ELSE 'high' END AS by_priority
    FROM tx_waits
    WHERE extra AND size IS NOT NULL AND priority IS NOT NULL
)
SELECT
    coalesce(by_size, 'all') AS size_band,
    coalesce(by_priority, 'all') AS priority_band,
    count(*) AS transactions,
    count(*) FILTER (fee = 0) AS free,
    count(*) FILTER (wait_us > 5) AS confirmed,
    avg(wait_us) FILTER (wait_us > 5) / 1e6 AS avg_wait,
    avg(fee) AS avg_fee
FROM banded
GROUP BY CUBE (by_size, by_priority)
HAVING count(*) > 0
