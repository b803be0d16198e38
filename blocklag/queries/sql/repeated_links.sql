SELECT
    lower(hex(txid)) AS txid,
    count(*) AS links,
    count(DISTINCT block) AS distinct_blocks,
    CASE count(DISTINCT block) WHEN 1 THEN 'redelivery' WHEN count(*) THEN 'fork' ELSE 'both' END AS cause,
    epoch_us(max(firstseen)) - epoch_us(min(firstseen)) AS spread_us
FROM relations LEFT JOIN blocks ON block = hash
WHERE txid IS NOT NULL AND block IS NOT NULL
GROUP BY relations.txid
HAVING count(*) > 1
