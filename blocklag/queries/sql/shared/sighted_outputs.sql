{{sightings}},
sighted_outputs AS (
    SELECT
        seq,
        vout::INT AS vout,
        output.value AS val,
        lower(hex(output.pk_script)) AS script,
        CASE
            WHEN script SIMILAR TO '76a914.{40}88ac' THEN 'pubkeyhash'
            WHEN script SIMILAR TO 'a914.{40}87' THEN 'scripthash'
            WHEN script SIMILAR TO '(21.{66}|41.{130})ac' THEN 'pubkey'
            WHEN script SIMILAR TO '(5[1-9a-f]|60)(21.{66}|41.{130})+(5[1-9a-f]|60)ae' THEN 'multisig'
            WHEN script = '6a' THEN 'nulldata'
            WHEN len(script) BETWEEN 4 AND 84 AND script[:4] = printf('6a%02x', len(script) // 2 - 2) THEN 'nulldata'
            ELSE 'nonstandard'
        END AS kind
    FROM (SELECT seq, unnest(outputs) AS output, generate_subscripts(outputs, 1) - 1 AS vout FROM sightings)
),
class_counts AS (
    SELECT
        seq,
        count(*) FILTER (o.kind = 'nonstandard')::INT AS nonstandard,
        count(*) FILTER (o.kind = 'pubkey')::INT AS pubkey,
        count(*) FILTER (o.kind = 'pubkeyhash')::INT AS pubkeyhash,
        count(*) FILTER (o.kind = 'scripthash')::INT AS scripthash,
        count(*) FILTER (o.kind = 'multisig')::INT AS multisig,
        count(*) FILTER (o.kind = 'nulldata')::INT AS nulldata
    FROM sightings LEFT JOIN sighted_outputs o USING (seq)
    GROUP BY seq
)
