WITH {{merged_txs}},
{{merged_txouts}},
{{merged_relations}}
SELECT
    lower(hex(t.txid)) AS txid, kind, firstseen, size, extra, priority, fee,
    (SELECT count(*) FROM merged_txouts o WHERE o.txid = t.txid) AS outputs,
    (SELECT count(*) FROM merged_relations r WHERE r.txid = t.txid) AS links
FROM merged_txs t
