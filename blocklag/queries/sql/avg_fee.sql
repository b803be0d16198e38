WITH {{week}}
SELECT kind, avg(fee) AS avg FROM week_links WHERE extra GROUP BY kind
