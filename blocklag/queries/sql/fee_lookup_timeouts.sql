WITH {{sightings}},
{{entries}},
first_loose AS (
    SELECT display_id, arg_min(seen_at, seq) AS seen_at FROM loose SEMI JOIN accepted USING (seq) GROUP BY ALL
),
delays AS (
    SELECT epoch_us(min(polled_at)) - epoch_us(seen_at) AS delay_us
    FROM first_loose s LEFT JOIN entries e ON e.display_id = s.display_id AND polled_at >= seen_at
    GROUP BY s.display_id, seen_at
)
SELECT
    timeout_ms::BIGINT AS timeout_ms,
    (SELECT count(*) FROM delays) AS lookups,
    count(delay_us) AS answered,
    count(delay_us) / nullif((SELECT count(*) FROM delays), 0) AS hit_rate,
    avg(delay_us) / 1000 AS avg_delay_ms
FROM unnest([100, 250, 500, 1000, 2000, 5000]) timeouts (timeout_ms) LEFT JOIN delays ON delay_us <= 1000 * timeout_ms
GROUP BY timeouts.timeout_ms
