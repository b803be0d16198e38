WITH stored_outputs AS (
    SELECT txid, list(vout ORDER BY vout) AS vouts, list(kind) AS kinds FROM txouts GROUP BY txid
),
checked AS (
    SELECT
        txid,
        raw IS NULL AS no_raw,
        unhex(sha256(unhex(sha256(raw)))) <> txid AS hash_mismatch,
        size <> octet_length(raw) AS size_mismatch,
        f.txid IS NULL AS no_features,
        vouts IS NULL AS no_outputs,
        vouts <> range(len(vouts)) AS vout_gap,
        f.txid IS NOT NULL AND [nonstandard, pubkey, pubkeyhash, scripthash, multisig, nulldata] IS DISTINCT FROM [
            len([found FOR found IN coalesce(kinds, []) IF found = class])
            FOR class IN ['nonstandard', 'pubkey', 'pubkeyhash', 'scripthash', 'multisig', 'nulldata']
        ] AS count_mismatch
    FROM txs LEFT JOIN tx_features f USING (txid) LEFT JOIN stored_outputs USING (txid)
)
SELECT lower(hex(txid)) AS txid, problem
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (txid)) INTO NAME problem VALUE present)
WHERE present
