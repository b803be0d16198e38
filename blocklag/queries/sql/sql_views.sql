WITH {{week}},
linked_kinds AS (SELECT kind, bool_or(extra) AS has_fee FROM week_links GROUP BY kind),
kind_statuses AS (
    SELECT if(kind IS NOT NULL AND bool_or(status = 'confirmed'), 1, count(DISTINCT status)) AS lines
    FROM statuses
    GROUP BY kind
)
SELECT view_name, (SELECT count(*) FROM statuses WHERE status = view_name) AS row_count
FROM unnest(['confirmed', 'unseen', 'mempool', 'forgotten']) names (view_name)
UNION ALL SELECT 'included', count(*) FROM week_links
UNION ALL SELECT 'lastweek', count(*) FROM txs JOIN clock ON firstseen > as_of - INTERVAL 168 HOUR
UNION ALL SELECT 'avg_conf_time', count(*) FROM linked_kinds
UNION ALL SELECT 'avg_fee', count(*) FILTER (has_fee) FROM linked_kinds
UNION ALL SELECT 'summary', count(*) + count(*) FILTER (has_fee AND kind IS NULL) FROM linked_kinds
UNION ALL SELECT 'conf_rates', coalesce(sum(lines), 0)::BIGINT FROM kind_statuses
