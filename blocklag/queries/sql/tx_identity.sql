WITH {{sightings}}
SELECT
    lower(hex(txid)) AS txid,
    {{display_id}} AS display_id,
    octet_length(raw)::INT AS size,
    count(*) - count(block_hash) AS loose,
    count(block_hash) AS in_block
FROM sightings
WHERE raw IS NOT NULL
GROUP BY ALL
