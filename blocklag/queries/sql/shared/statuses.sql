{{links}},
{{unlinked}},
week_links AS (SELECT c.as_of, l.* FROM clock c JOIN links l ON l.firstseen > c.as_of - INTERVAL 168 HOUR),
statuses AS (
    SELECT as_of, kind, if(wait_us > 5, 'confirmed', 'unseen') AS status FROM week_links WHERE wait_us <> 5
    UNION ALL
    SELECT as_of, kind, if(firstseen > as_of - INTERVAL 72 HOUR, 'mempool', 'forgotten')
    FROM clock JOIN unlinked ON firstseen > as_of - INTERVAL 168 HOUR AND firstseen <> as_of - INTERVAL 72 HOUR
)
