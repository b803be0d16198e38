WITH dangling (constraint_name, id) AS (
    SELECT 'txouts_txs', txid FROM txouts ANTI JOIN txs USING (txid)
    UNION ALL SELECT 'relations_txs', txid FROM relations ANTI JOIN txs USING (txid)
    UNION ALL SELECT 'relations_blocks', block FROM relations ANTI JOIN blocks ON block = hash
)
SELECT constraint_name, lower(hex(id)) AS missing_key, count(*) AS row_count
FROM dangling
WHERE id IS NOT NULL
GROUP BY ALL
