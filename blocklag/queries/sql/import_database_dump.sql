WITH {{tx_waits}}
SELECT
    lower(hex(t.txid)) AS txid,
    kind,
    firstseen,
    size,
    extra,
    priority,
    fee,
    sha256(raw) AS raw_sha256,
    coalesce(list_sum([nonstandard, pubkey, pubkeyhash, scripthash, multisig, nulldata]), 0)::BIGINT AS counted_outputs,
    (SELECT coalesce(sum(val), 0) FROM txouts o WHERE o.txid = t.txid)::DECIMAL(38, 0) AS output_value,
    (SELECT count(*) FROM relations r WHERE r.txid = t.txid) AS links,
    block_at AS block_time
FROM tx_waits t
LEFT JOIN tx_features f ON f.txid = t.txid
