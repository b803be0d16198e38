WITH {{entries}}
SELECT polled_at, display_id, fee, priority, count(*) OVER (PARTITION BY polled_at, display_id) AS listings
FROM entries
QUALIFY row_number() OVER (PARTITION BY polled_at, display_id ORDER BY coins, priority) = 1
