SELECT kind AS stored_kind, {{derived_kind}} AS derived_kind, count(*) AS transactions
FROM txs LEFT JOIN tx_features USING (txid)
GROUP BY ALL
