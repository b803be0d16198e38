WITH midnights AS (SELECT TIMESTAMPTZ '2024-01-02 00:00:00+00' + to_hours(24 * day) AS as_of FROM range(30) days (day)),
timed_links AS (SELECT txid, firstseen AS block_at FROM relations JOIN blocks ON block = hash),
counted AS (
    SELECT
        as_of,
        kind,
        count(*) FILTER (epoch_us(block_at) - epoch_us(firstseen) > 5) AS confirmed,
        count(*) FILTER (epoch_us(block_at) - epoch_us(firstseen) < 5) AS unseen,
        count(*) FILTER (block_at IS NULL AND firstseen > as_of - INTERVAL 72 HOUR) AS mempool,
        count(*) FILTER (block_at IS NULL AND firstseen < as_of - INTERVAL 72 HOUR) AS forgotten
    FROM midnights
    JOIN txs t ON firstseen > as_of - INTERVAL 168 HOUR AND firstseen <= as_of
    LEFT JOIN timed_links l ON l.txid = t.txid AND block_at <= as_of
    GROUP BY as_of, kind
)
SELECT * FROM counted WHERE confirmed + unseen + mempool + forgotten > 0
