WITH {{sightings}},
sighted AS (
    SELECT
        lower(hex(txid)) AS txid,
        min(seen_at) AS first_at,
        min(seen_at) + INTERVAL 72 HOUR AS due_at,
        min(seen_at) FILTER (block_hash IS NOT NULL) AS resolved_at
    FROM sightings
    WHERE raw IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM sighted
WHERE due_at < TIMESTAMPTZ '2024-02-05 00:00:00+00' AND (resolved_at IS NULL OR resolved_at > due_at)
