WITH {{merged_txs}},
{{merged_relations}},
{{merged_blocks}}
SELECT kind, confirmed, unseen, mempool, forgotten, conf_time, fee
FROM (
    WITH txs AS (FROM merged_txs),
    relations AS (FROM merged_relations),
    blocks AS (FROM merged_blocks),
    clock AS (SELECT TIMESTAMPTZ '2024-02-05 00:00:00+00' AS as_of),
    {{statuses}},
    {{kind_figures}}
    SELECT * FROM kind_figures
)
