WITH {{week}},
{{stats}},
{{buckets}},
numbers (report, kind, field, col, value) AS (
    SELECT 'avg_conf_time', kind, 'avg', NULL::INT, avg(wait_us) / 1e6 FROM week_links GROUP BY kind
    UNION ALL
    SELECT 'avg_conf_time', kind, 'confirmed', NULL, count(*) FROM week_links GROUP BY kind
    UNION ALL
    SELECT 'conf_rates', kind, status, NULL, count(*) FROM statuses GROUP BY kind, status
    UNION ALL
    SELECT
        'every_histogram', kind, unnest(['max', 'leftout', 'intail', 'rightout']), NULL,
        unnest([max, leftout, intail, rightout])
    FROM stats
    WHERE kind IS NOT NULL
    UNION ALL
    SELECT 'every_histogram', kind, 'count', col, count FROM buckets
)
SELECT * FROM numbers WHERE value IS NOT NULL
