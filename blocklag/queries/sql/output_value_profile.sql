SELECT
    t.kind AS tx_kind,
    o.kind AS output_kind,
    if(val <= 0, 0, len(val::TEXT))::INT AS digits,
    count(*) AS outputs,
    count(DISTINCT txid) AS transactions,
    sum(val)::DECIMAL(38, 0) AS total_value,
    max(val) AS max_value
FROM txouts o JOIN txs t USING (txid)
GROUP BY ALL
