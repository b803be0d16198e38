WITH {{week}}
SELECT
    lower(hex(txid)) AS txid, lower(hex(block)) AS block, kind, firstseen, extra, fee, wait_us AS conf_us,
    CASE WHEN wait_us > 5 THEN 'confirmed' WHEN wait_us < 5 THEN 'unseen' END AS status
FROM week_links
