sighted_blocks AS (
    SELECT
        unhex(sha256(unhex(sha256(header)))) AS hash,
        unhex(hex(header)[9:72]) AS parent,
        min(seq) AS seq,
        arg_min(seen_at, seq) AS firstseen
    FROM block_observations
    WHERE octet_length(header) = 80
    GROUP BY header
)
