WITH {{bad_txs}},
stored AS (
    SELECT txid, 'txs' AS origin FROM txs
    UNION ALL SELECT txid, 'tx_features' FROM tx_features
    UNION ALL SELECT txid, 'txouts' FROM txouts
    UNION ALL SELECT txid, 'relations' FROM relations
)
SELECT
    lower(hex(txid)) AS txid,
    count(*) FILTER (origin = 'txs') AS txs_rows,
    count(*) FILTER (origin = 'tx_features') AS feature_rows,
    count(*) FILTER (origin = 'txouts') AS txout_rows,
    count(*) FILTER (origin = 'relations') AS relation_rows
FROM stored ANTI JOIN bad USING (txid)
GROUP BY ALL
