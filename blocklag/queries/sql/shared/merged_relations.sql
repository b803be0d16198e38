merged_relations AS (
    SELECT * FROM relations UNION ALL SELECT txid, block_hash FROM accepted WHERE block_hash IS NOT NULL
)
