WITH {{tx_waits}},
banded AS (
    SELECT
        *,
        list_max([if(1::BIGINT << power <= fee // size, 1::BIGINT << power, 0) FOR power IN range(63)]) AS rate_floor
    FROM tx_waits
    WHERE priced
)
SELECT
    kind,
    rate_floor,
    count(*) AS transactions,
    count(*) FILTER (NOT linked) AS unlinked,
    count(*) FILTER (wait_us > 5) AS confirmed,
    avg(wait_us) FILTER (wait_us > 5) / 1e6 AS avg_wait,
    median(wait_us) FILTER (wait_us > 5) / 1e6 AS median_wait
FROM banded
GROUP BY ALL
