WITH {{week}},
{{buckets}},
{{labels}},
leaderboard AS (
    SELECT
        kind,
        row_number() OVER (ORDER BY count(*) DESC, kind NULLS LAST)::INT AS position,
        count(*) AS confirmed,
        sum(wait_us) // count(wait_us) // 1000000 AS seconds
    FROM week_links
    GROUP BY kind
    HAVING sum(wait_us) > 0
),
sections AS (
    SELECT
        l.*,
        (SELECT count(*) FROM statuses s WHERE s.kind = l.kind) AS total,
        (SELECT max(col) FROM buckets b WHERE b.kind = l.kind) AS max_col,
        (SELECT max(count) FROM buckets b WHERE b.kind = l.kind) AS max_count
    FROM labels l
)
SELECT
    kind, coalesce(label, kind) AS label, position, confirmed,
    (seconds // 60) || 'm ' || (seconds % 60) || 's' AS wait_text,
    total, max_col, max_count, '00:00' AS updated
FROM leaderboard FULL JOIN sections USING (kind)
