WITH {{week}},
{{kind_figures}},
{{buckets}},
{{labels}}
SELECT
    kind,
    label,
    nullif(forgotten, 0) AS forgotten,
    nullif(mempool, 0) AS mempool,
    nullif(unseen, 0) AS unseen,
    nullif(confirmed, 0) AS confirmed,
    histogram_data
FROM labels LEFT JOIN kind_figures USING (kind) LEFT JOIN nested_buckets USING (kind)
