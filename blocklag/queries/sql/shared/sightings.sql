sightings AS (
    SELECT DISTINCT ON (seq) *, unhex(sha256(unhex(sha256(raw)))) AS txid FROM tx_observations
),
accepted AS (
    SELECT * FROM sightings WHERE raw IS NOT NULL AND (kind IS NULL OR list_contains({{kinds}}, kind))
),
loose AS (
    SELECT *, {{display_id}} AS display_id FROM sightings WHERE raw IS NOT NULL AND block_hash IS NULL
),
first_accepted AS (SELECT * FROM accepted QUALIFY seq = min(seq) OVER (PARTITION BY txid))
