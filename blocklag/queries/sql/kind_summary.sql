WITH {{week}}
SELECT kind, avg(wait_us) / 1e6 AS conf_time, avg(fee) FILTER (extra AND kind IS NOT NULL) AS fee
FROM week_links
GROUP BY kind
UNION ALL
SELECT kind, NULL, avg(fee) FROM week_links WHERE extra AND kind IS NULL GROUP BY kind
