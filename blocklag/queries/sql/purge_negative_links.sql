WITH {{bad_txs}}
SELECT lower(hex(txid)) AS txid, lower(hex(block)) AS block, count(*) AS copies
FROM relations ANTI JOIN bad USING (txid)
GROUP BY ALL
