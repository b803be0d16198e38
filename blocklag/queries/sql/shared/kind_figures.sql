kind_figures AS (
    SELECT
        as_of,
        kind,
        avg(wait_us) / 1e6 AS conf_time,
        avg(fee) FILTER (extra) AS fee,
        count(block) AS links,
        count(*) FILTER (status = 'confirmed') AS confirmed,
        count(*) FILTER (status = 'unseen') AS unseen,
        count(*) FILTER (status = 'mempool') AS mempool,
        count(*) FILTER (status = 'forgotten') AS forgotten
    FROM (SELECT * FROM week_links UNION ALL BY NAME SELECT * FROM statuses)
    GROUP BY as_of, kind
)
