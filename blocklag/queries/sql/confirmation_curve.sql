WITH {{history_end}},
{{tx_waits}},
durations AS (
    SELECT
        kind,
        coalesce(block_at <= as_of, false) AS confirms,
        (if(confirms, wait_us, epoch_us(as_of) - epoch_us(firstseen)) + 59999999) // 60000000 AS wait_minutes
    FROM tx_waits JOIN clock ON firstseen < as_of
    WHERE extra IS NOT NULL AND (wait_us IS NULL OR wait_us > 5)
),
steps AS (
    SELECT
        kind,
        wait_minutes,
        (
            SELECT count(*) FROM durations d
            WHERE d.kind IS NOT DISTINCT FROM s.kind AND d.wait_minutes >= s.wait_minutes
        ) AS at_risk,
        confirmed
    FROM (SELECT kind, wait_minutes, count(*) AS confirmed FROM durations WHERE confirms GROUP BY ALL) s
)
SELECT *, product(1 - confirmed / at_risk) OVER (PARTITION BY kind ORDER BY wait_minutes) AS still_waiting FROM steps
