WITH {{tx_waits}}
SELECT lower(hex(txid)) AS txid, kind, wait_us, count(*) AS blocks_waited
FROM tx_waits t JOIN blocks b ON b.firstseen > t.firstseen AND b.firstseen <= t.block_at
WHERE wait_us > 5
GROUP BY ALL
