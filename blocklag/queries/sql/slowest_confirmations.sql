WITH {{tx_waits}},
dated AS (SELECT *, timezone('UTC', firstseen)::DATE AS seen_on, lower(hex(txid)) AS id FROM tx_waits WHERE wait_us > 5)
SELECT
    kind, seen_on, row_number() OVER (PARTITION BY kind, seen_on ORDER BY wait_us DESC, id)::INT AS position,
    id AS txid, wait_us, size, extra, fee
FROM dated
QUALIFY position <= 10
