WITH {{sightings}},
gaps AS (
    SELECT txid, seen_at, epoch_us(seen_at) - lag(epoch_us(seen_at)) OVER (PARTITION BY txid ORDER BY seen_at) AS gap_us
    FROM loose
)
SELECT
    lower(hex(txid)) AS txid, count(*) AS sightings, min(seen_at) AS first_at, max(seen_at) AS last_at,
    max(gap_us) AS longest_gap_us, 1 + count(*) FILTER (gap_us > 60000000) AS bursts
FROM gaps
GROUP BY ALL
HAVING count(*) > 1
