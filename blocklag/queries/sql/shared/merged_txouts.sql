merged_txouts AS (
    SELECT * FROM txouts
    UNION ALL
    SELECT txid, vout, o.val, o.kind
    FROM accepted JOIN sighted_outputs o USING (seq) ANTI JOIN txouts USING (txid, vout)
    QUALIFY seq = min(seq) OVER (PARTITION BY txid, vout)
)
