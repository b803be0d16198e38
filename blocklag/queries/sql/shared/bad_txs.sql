{{week}},
bad AS (SELECT DISTINCT txid FROM week_links WHERE wait_us < 0)
