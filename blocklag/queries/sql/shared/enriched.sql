{{entries}},
enriched AS (
    SELECT
        s.seq,
        s.seen_at,
        e.polled_at IS NOT NULL AS extra,
        e.polled_at,
        coalesce(e.fee, 0) AS fee,
        coalesce(e.priority, 0) AS priority
    FROM loose s
    LEFT JOIN entries e
        ON e.display_id = s.display_id
        AND epoch_us(e.polled_at) BETWEEN epoch_us(s.seen_at) AND epoch_us(s.seen_at) + 250000
    QUALIFY row_number() OVER (PARTITION BY s.seq ORDER BY e.polled_at, e.coins, e.priority) = 1
)
