WITH {{sighted_outputs}},
{{merged_txouts}}
SELECT lower(hex(txid)) AS txid, vout, val, kind FROM merged_txouts
