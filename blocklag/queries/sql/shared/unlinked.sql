unlinked AS (SELECT * FROM txs ANTI JOIN relations USING (txid))
