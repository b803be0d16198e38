tx_waits AS (
    SELECT
        t.*,
        l.txid IS NOT NULL AS linked,
        l.block_at,
        epoch_us(l.block_at) - epoch_us(t.firstseen) AS wait_us,
        t.extra AND t.fee >= 0 AND t.size > 0 AS priced
    FROM txs t
    LEFT JOIN (
        SELECT r.txid, min(b.firstseen) AS block_at
        FROM relations r LEFT JOIN blocks b ON b.hash = r.block
        GROUP BY r.txid
    ) l ON l.txid = t.txid
)
