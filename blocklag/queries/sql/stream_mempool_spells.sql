WITH listings AS (SELECT DISTINCT polled_at, unnest(map_keys(entries)) AS display_id FROM mempool_snapshots),
gaps AS (
    SELECT *, epoch_us(polled_at) - lag(epoch_us(polled_at)) OVER (PARTITION BY display_id ORDER BY polled_at) AS gap_us
    FROM listings
),
numbered AS (
    SELECT *, count(*) FILTER (gap_us >= 60000000) OVER (PARTITION BY display_id ORDER BY polled_at) AS spell FROM gaps
)
SELECT display_id, min(polled_at) AS first_at, max(polled_at) AS last_at, count(*) AS polls
FROM numbered
GROUP BY display_id, spell
