WITH {{history_end}}
SELECT {{tx_columns}} FROM txs JOIN clock ON firstseen > as_of - INTERVAL 168 HOUR
