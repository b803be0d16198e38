WITH {{sightings}},
{{merged_relations}}
SELECT lower(hex(txid)) AS txid, lower(hex(block)) AS block, count(*) AS copies FROM merged_relations GROUP BY ALL
