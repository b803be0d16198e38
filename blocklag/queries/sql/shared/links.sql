links AS (
    SELECT t.*, r.block, epoch_us(b.firstseen) - epoch_us(t.firstseen) AS wait_us
    FROM txs t
    JOIN relations r ON r.txid = t.txid
    JOIN blocks b ON b.hash = r.block
)
