WITH {{week}},
negative AS (
    SELECT as_of, txid, kind, firstseen, count(*) AS negative_links, min(wait_us) AS worst_wait_us
    FROM week_links
    WHERE wait_us < 0
    GROUP BY ALL
)
SELECT
    lower(hex(n.txid)) AS txid, kind, negative_links, worst_wait_us,
    (SELECT count(*) FROM relations r WHERE r.txid = n.txid) AS links_to_delete,
    CASE
        WHEN firstseen > as_of - INTERVAL 72 HOUR THEN 'mempool'
        WHEN firstseen < as_of - INTERVAL 72 HOUR THEN 'forgotten'
    END AS status_after
FROM negative n
