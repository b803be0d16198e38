{{sighted_outputs}},
{{enriched}},
merged_txs AS (
    SELECT * FROM txs
    UNION ALL
    SELECT
        s.txid, coalesce(s.kind, {{derived_kind}}), s.seen_at, octet_length(s.raw)::INT,
        e.extra, e.priority, e.fee, s.raw
    FROM first_accepted s JOIN class_counts USING (seq) LEFT JOIN enriched e USING (seq) ANTI JOIN txs USING (txid)
)
