{{sighted_blocks}},
merged_blocks AS (
    SELECT * FROM blocks UNION ALL SELECT hash, firstseen, NULL FROM sighted_blocks ANTI JOIN blocks USING (hash)
)
