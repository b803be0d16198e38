WITH {{week}},
counted AS (
    SELECT kind, coalesce(status, 'total') AS bucket, count(*) AS num, max(count(*)) OVER (PARTITION BY kind) AS total
    FROM statuses
    GROUP BY kind, ROLLUP (status)
)
SELECT
    kind,
    bucket,
    if(bucket = 'mempool', 'Unconfirmed', upper(bucket[1]) || bucket[2:]) AS label,
    num,
    100 * num / total AS pct,
    printf('%.2f%%', (10000 * num // total + (2 * (10000 * num % total) >= total)::INT) / 100) AS pct_text
FROM counted
