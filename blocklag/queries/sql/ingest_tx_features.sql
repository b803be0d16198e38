WITH {{sighted_outputs}},
merged AS (
    SELECT * FROM tx_features
    UNION ALL
    SELECT txid, c.* EXCLUDE (seq)
    FROM first_accepted JOIN class_counts c USING (seq) ANTI JOIN tx_features USING (txid)
)
SELECT * REPLACE (lower(hex(txid)) AS txid) FROM merged
