WITH {{entries}},
earliest AS (
    SELECT * FROM entries QUALIFY row_number() OVER (PARTITION BY display_id ORDER BY polled_at, coins, priority) = 1
),
lacking AS (SELECT *, CASE WHEN extra IS NOT TRUE THEN {{display_id}} END AS display_id FROM txs)
SELECT
    lower(hex(txid)) AS txid,
    firstseen,
    if(e.polled_at IS NULL, t.extra, true) AS extra,
    coalesce(e.fee, t.fee) AS fee,
    coalesce(e.priority, t.priority) AS priority,
    e.polled_at IS NOT NULL AS updated
FROM lacking t LEFT JOIN earliest e USING (display_id)
