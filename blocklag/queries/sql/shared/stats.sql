stats AS (
    SELECT
        k.kind,
        (SELECT max(wait_us) / 1e6 FROM week_links w WHERE w.kind = k.kind) AS max,
        (SELECT count(*) FROM statuses s WHERE s.kind = k.kind AND status = 'unseen') AS leftout,
        0::BIGINT AS intail,
        (SELECT count(*) FROM statuses s WHERE s.kind = k.kind AND status IN ('mempool', 'forgotten')) AS rightout
    FROM (SELECT DISTINCT kind FROM txs) k
)
