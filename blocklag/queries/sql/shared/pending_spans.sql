{{tx_waits}},
spans AS (
    SELECT *, epoch_us(firstseen) AS start_us, epoch_us(least(block_at, firstseen + INTERVAL 72 HOUR)) AS stop_us
    FROM tx_waits
    WHERE firstseen IS NOT NULL
)
