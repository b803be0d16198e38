WITH {{tx_waits}},
per_rate AS (
    SELECT
        kind, target_minutes, rate, count(*) AS transactions,
        count(*) FILTER (wait_us <= target_minutes * 60000000::BIGINT) AS met
    FROM (
        SELECT kind, fee // size AS rate, wait_us, unnest([30, 60, 360, 1440]) AS target_minutes
        FROM tx_waits
        WHERE priced AND firstseen < TIMESTAMPTZ '2024-01-30 00:00:00+00'
    )
    GROUP BY ALL
),
at_or_above AS (
    SELECT kind, target_minutes, rate, sum(transactions) OVER dearer AS transactions, sum(met) OVER dearer AS met
    FROM per_rate
    WINDOW dearer AS (PARTITION BY kind, target_minutes ORDER BY rate DESC)
)
SELECT
    kind,
    target_minutes,
    min(rate) FILTER (5 * met >= 4 * transactions) AS min_rate,
    max(transactions) FILTER (5 * met >= 4 * transactions)::BIGINT AS transactions,
    max(met) FILTER (5 * met >= 4 * transactions)::BIGINT AS met
FROM at_or_above
GROUP BY kind, target_minutes
