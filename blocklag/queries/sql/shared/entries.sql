entries AS (
    SELECT
        polled_at,
        entry.key AS display_id,
        coalesce(entry.value.fee, 0) AS coins,
        round(coins * 100000000)::BIGINT AS fee,
        coalesce(entry.value.startingpriority, 0) AS priority
    FROM (SELECT polled_at, unnest(map_entries(entries)) AS entry FROM mempool_snapshots)
)
