WITH {{tx_waits}}
SELECT
    coalesce(nullif(concat_ws(
        '+',
        if(nonstandard > 0, 'nonstandard', NULL),
        if(pubkey > 0, 'pubkey', NULL),
        if(pubkeyhash > 0, 'pubkeyhash', NULL),
        if(scripthash > 0, 'scripthash', NULL),
        if(multisig > 0, 'multisig', NULL),
        if(nulldata > 0, 'nulldata', NULL)
    ), ''), 'none') AS mix,
    count(*) AS transactions,
    count(*) FILTER (wait_us > 5) AS confirmed,
    avg(wait_us) FILTER (wait_us > 5) / 1e6 AS avg_wait,
    avg(size) AS avg_size,
    avg(fee) FILTER (extra) AS avg_fee
FROM tx_waits JOIN tx_features USING (txid)
GROUP BY ALL
