WITH checked AS (
    SELECT
        'tx_observations' AS source,
        seq,
        CASE
            WHEN raw IS NULL THEN 'null_raw'
            WHEN NOT list_contains({{kinds}}, kind) THEN 'unknown_kind'
            WHEN block_hash IS NOT NULL THEN 'in_block'
            ELSE 'loose'
        END AS verdict
    FROM tx_observations
    UNION ALL
    SELECT 'block_observations', seq, if(octet_length(header) = 80, 'block', 'bad_header') FROM block_observations
)
SELECT source, seq, count(*) AS copies, verdict, verdict IN ('in_block', 'loose', 'block') AS accepted
FROM checked
GROUP BY source, seq, verdict
