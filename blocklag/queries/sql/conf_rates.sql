WITH {{week}},
placed AS (
    SELECT
        kind,
        status,
        if(kind IS NOT NULL AND bool_or(status = 'confirmed') OVER (PARTITION BY kind), 'together', status) AS line
    FROM statuses
)
SELECT
    kind,
    nullif(count(*) FILTER (status = 'forgotten'), 0) AS forgotten,
    nullif(count(*) FILTER (status = 'mempool'), 0) AS mempool,
    nullif(count(*) FILTER (status = 'unseen'), 0) AS unseen,
    nullif(count(*) FILTER (status = 'confirmed'), 0) AS confirmed
FROM placed
GROUP BY kind, line
