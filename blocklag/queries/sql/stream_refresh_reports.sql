WITH clock AS (SELECT TIMESTAMPTZ '2024-01-31 00:00:00+00' + to_hours(unnest([0, 24, 72])) AS as_of),
{{statuses}},
{{kind_figures}}
SELECT as_of, kind, conf_time AS avg, links, confirmed, unseen, mempool, forgotten FROM kind_figures
