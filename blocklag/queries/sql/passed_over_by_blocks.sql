WITH {{tx_waits}},
rated AS (
    SELECT txid, kind, firstseen, block_at, fee // size AS rate FROM tx_waits WHERE priced AND firstseen IS NOT NULL
),
members AS (SELECT DISTINCT block AS hash, txid, kind, rate FROM relations JOIN rated USING (txid)),
medians AS (
    SELECT hash, firstseen AS seen, list(rate ORDER BY rate)[(count(*) + 1) // 2] AS median_rate
    FROM members JOIN blocks USING (hash)
    WHERE firstseen IS NOT NULL
    GROUP BY ALL
),
fates AS (
    SELECT hash, kind, median_rate, rate, true AS is_taken FROM medians JOIN members USING (hash)
    UNION ALL
    SELECT hash, kind, median_rate, rate, false
    FROM medians JOIN rated
        ON epoch_us(seen) > epoch_us(firstseen)
        AND epoch_us(seen) < least(epoch_us(block_at), epoch_us(firstseen) + 72 * 3600000000)
)
SELECT
    lower(hex(hash)) AS hash,
    kind,
    median_rate,
    count(*) FILTER (is_taken) AS taken,
    count(*) FILTER (NOT is_taken) AS waiting,
    count(*) FILTER (NOT is_taken AND rate > median_rate) AS passed_over
FROM fates
GROUP BY ALL
