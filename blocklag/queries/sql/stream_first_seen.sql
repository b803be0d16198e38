WITH {{sightings}}
SELECT lower(hex(txid)) AS txid, seq, seen_at AS firstseen, block_hash IS NOT NULL AS in_block
FROM first_accepted ANTI JOIN txs USING (txid)
