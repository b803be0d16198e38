WITH {{messages}},
{{sightings}},
heard AS (
    SELECT lower(id) AS display_id, count(*) AS messages, min(received_at) AS first_at
    FROM announcements
    WHERE type = 'tx' AND json_type(body, 'txid') = 'VARCHAR'
    GROUP BY ALL
),
seen AS (SELECT display_id, count(*) AS sightings, min(seen_at) AS first_at FROM loose GROUP BY ALL)
SELECT
    display_id, coalesce(messages, 0) AS messages, coalesce(sightings, 0) AS sightings,
    epoch_us(heard.first_at) - epoch_us(seen.first_at) AS lag_us
FROM heard FULL JOIN seen USING (display_id)
