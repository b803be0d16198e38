WITH {{messages}},
windows AS (
    SELECT type, size, (floor(epoch_us(sent_at) / 15000000)::BIGINT - unnest(range(4))) * 15000000 AS start_us
    FROM announcements
    WHERE sent_at IS NOT NULL
)
SELECT timezone('UTC', make_timestamp(start_us)) AS window_start, type, count(*) AS messages, max(size) AS max_size
FROM windows
GROUP BY ALL
