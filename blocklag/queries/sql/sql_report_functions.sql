WITH {{week}},
{{stats}},
{{buckets}}
SELECT
    kind, col, count, max,
    coalesce(leftout, 0) AS leftout, coalesce(intail, 0) AS intail, coalesce(rightout, 0) AS rightout
FROM unnest({{kinds}}) kinds (kind) LEFT JOIN stats USING (kind) LEFT JOIN buckets USING (kind)
