buckets AS (
    SELECT kind, col, count(*) AS count
    FROM (
        SELECT kind, (50 * wait_us::HUGEINT // max(wait_us) OVER (PARTITION BY kind) + 1)::INT AS col
        FROM week_links
        WHERE wait_us > 5 AND kind IS NOT NULL
    )
    GROUP BY kind, col
),
nested_buckets AS (
    SELECT
        kind,
        coalesce(list({'kind': kind, 'col': col, 'count': count} ORDER BY col) FILTER (col > 0), []) AS histogram_data
    FROM (SELECT DISTINCT kind FROM txs WHERE kind IS NOT NULL) LEFT JOIN buckets USING (kind)
    GROUP BY kind
)
