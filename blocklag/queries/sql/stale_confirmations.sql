WITH RECURSIVE {{placed_blocks}},
{{sightings}}
SELECT
    lower(hex(txid)) AS txid,
    count(DISTINCT hash) FILTER (NOT on_best_chain) AS stale_blocks,
    first(lower(hex(hash)) ORDER BY height, hash) FILTER (on_best_chain) AS confirmed_in
FROM accepted JOIN placed_blocks ON block_hash = hash
GROUP BY ALL
HAVING stale_blocks > 0
