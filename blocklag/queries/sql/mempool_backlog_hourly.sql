WITH {{history_end}},
{{pending_spans}},
hours AS (SELECT *, (start_us // 3600000000 + unnest(range(74))) * 3600000000 AS hour_us FROM spans)
SELECT
    timezone('UTC', make_timestamp(hour_us)) AS at_hour,
    kind,
    count(*) AS pending,
    coalesce(sum(size), 0)::BIGINT AS bytes,
    coalesce(sum(fee) FILTER (extra), 0)::BIGINT AS fees
FROM hours JOIN clock ON hour_us <= epoch_us(as_of)
WHERE start_us <= hour_us AND hour_us < stop_us
GROUP BY ALL
