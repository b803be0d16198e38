SELECT
    'tx_observations' AS source, seq, seen_at AS observed_at, sha256(raw) AS payload_sha256,
    len(outputs)::INT AS elements,
    list_sum([output.value FOR output IN outputs])::DECIMAL(38, 0) AS total_value
FROM tx_observations
UNION ALL
SELECT 'block_observations', seq, seen_at, sha256(header), NULL, NULL FROM block_observations
UNION ALL
SELECT 'mempool_snapshots', NULL, polled_at, NULL, cardinality(entries)::INT, NULL FROM mempool_snapshots
