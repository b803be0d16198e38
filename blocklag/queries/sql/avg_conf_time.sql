WITH {{week}}
SELECT kind, avg(wait_us) / 1e6 AS avg, count(*) AS confirmed FROM week_links GROUP BY kind
