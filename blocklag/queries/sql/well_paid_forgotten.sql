WITH {{history_end}},
{{tx_waits}},
offers AS (SELECT *, fee / size AS rate FROM tx_waits JOIN clock ON firstseen > as_of - INTERVAL 168 HOUR WHERE priced),
medians AS (
    SELECT kind, list(rate ORDER BY rate)[(count(*) + 1) // 2] AS median_rate FROM offers WHERE linked GROUP BY kind
)
SELECT
    lower(hex(txid)) AS txid, kind, firstseen, rate, median_rate,
    (SELECT count(*) FROM offers other WHERE other.linked AND other.kind = o.kind AND other.rate < o.rate) AS outbid
FROM offers o JOIN medians USING (kind)
WHERE NOT linked AND firstseen < as_of - INTERVAL 72 HOUR AND rate >= median_rate
