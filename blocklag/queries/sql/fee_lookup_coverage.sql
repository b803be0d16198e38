WITH hourly AS (
    SELECT
        timezone('UTC', date_trunc('hour', timezone('UTC', firstseen))) AS hour_start,
        count(*) FILTER (extra) AS found,
        count(*) FILTER (NOT extra) AS timed_out,
        count(*) FILTER (extra IS NULL) AS in_block
    FROM txs
    WHERE firstseen IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    found / nullif(found + timed_out, 0) AS hit_rate,
    sum(found) OVER last_day / nullif(sum(found + timed_out) OVER last_day, 0) AS day_hit_rate
FROM hourly
WINDOW last_day AS (ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
