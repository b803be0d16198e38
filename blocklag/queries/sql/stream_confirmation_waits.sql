WITH {{sightings}},
{{sighted_blocks}}
SELECT
    s.seq,
    lower(hex(s.txid)) AS txid,
    lower(hex(b.hash)) AS block,
    epoch_us(b.firstseen) - epoch_us(f.seen_at) AS conf_us,
    CASE WHEN conf_us > 5 THEN 'confirmed' WHEN conf_us < 5 THEN 'unseen' END AS status
FROM accepted s JOIN first_accepted f ON f.txid = s.txid JOIN sighted_blocks b ON b.hash = s.block_hash
