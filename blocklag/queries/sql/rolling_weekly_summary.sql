WITH {{links}},
dated AS (SELECT *, timezone('UTC', firstseen)::DATE AS seen_on FROM links WHERE firstseen IS NOT NULL)
SELECT
    d.kind,
    d.seen_on,
    count(*) FILTER (l.seen_on = d.seen_on) AS links,
    avg(wait_us) FILTER (l.seen_on = d.seen_on) / 1e6 AS conf_time,
    count(*) AS week_links,
    avg(wait_us) / 1e6 AS week_conf_time,
    avg(fee) FILTER (extra) AS week_fee
FROM (SELECT DISTINCT kind, seen_on FROM dated) d
JOIN dated l ON l.kind IS NOT DISTINCT FROM d.kind AND l.seen_on BETWEEN d.seen_on - 6 AND d.seen_on
GROUP BY d.kind, d.seen_on
