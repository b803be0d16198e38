WITH members AS (
    SELECT r.block, t.*, (SELECT sum(val) FROM txouts o WHERE o.txid = t.txid) AS value
    FROM (SELECT DISTINCT * FROM relations) r JOIN txs t USING (txid)
),
contents AS (
    SELECT
        hash,
        b.firstseen,
        count(txid) AS transactions,
        coalesce(sum(size), 0)::BIGINT AS bytes,
        coalesce(sum(fee) FILTER (extra), 0)::BIGINT AS fees,
        coalesce(sum(value), 0)::DECIMAL(38, 0) AS output_value,
        count(*) FILTER (epoch_us(b.firstseen) - epoch_us(m.firstseen) < 5) AS unseen,
        avg(epoch_us(b.firstseen) - epoch_us(m.firstseen)) / 1e6 AS avg_wait
    FROM blocks b LEFT JOIN members m ON m.block = b.hash
    GROUP BY hash, b.firstseen
)
SELECT
    lower(hex(c.hash)) AS hash,
    c.* EXCLUDE (hash, firstseen),
    epoch_us(c.firstseen) - epoch_us(earlier.firstseen) AS gap_us
FROM contents c ASOF LEFT JOIN blocks earlier ON c.firstseen > earlier.firstseen
