WITH {{history_end}},
{{unlinked}},
{{sightings}}
SELECT
    lower(hex(u.txid)) AS txid,
    firstseen,
    fee,
    CASE
        WHEN firstseen > as_of - INTERVAL 72 HOUR THEN 'mempool'
        WHEN firstseen < as_of - INTERVAL 72 HOUR THEN 'forgotten'
    END AS status_before,
    count(s.seq) AS new_links,
    min(s.seen_at) AS linked_at,
    if(new_links > 0, 'linked', status_before) AS status_after
FROM unlinked u
LEFT JOIN clock ON firstseen > as_of - INTERVAL 168 HOUR
LEFT JOIN accepted s ON s.txid = u.txid AND s.block_hash IS NOT NULL
GROUP BY u.txid, firstseen, fee, as_of
