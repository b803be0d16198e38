WITH {{pending_spans}}
SELECT
    lower(hex(t.txid)) AS txid,
    count(queued.txid) AS ahead,
    coalesce(sum(queued.size), 0)::BIGINT AS ahead_bytes,
    t.wait_us
FROM spans t LEFT JOIN spans queued ON queued.start_us < t.start_us AND t.start_us < queued.stop_us
GROUP BY t.txid, t.wait_us
