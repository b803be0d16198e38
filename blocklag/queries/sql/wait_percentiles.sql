WITH {{week}},
sorted AS (
    SELECT kind, count(*) AS n, list(wait_us ORDER BY wait_us) AS waits FROM week_links WHERE wait_us > 5 GROUP BY kind
)
SELECT
    kind, n AS links,
    waits[(n * 50 + 99) // 100] AS p50_us, waits[(n * 90 + 99) // 100] AS p90_us, waits[(n * 99 + 99) // 100] AS p99_us
FROM sorted
