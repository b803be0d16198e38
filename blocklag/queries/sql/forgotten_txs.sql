WITH {{history_end}},
{{unlinked}}
SELECT {{tx_columns}}
FROM unlinked JOIN clock ON firstseen > as_of - INTERVAL 168 HOUR AND firstseen < as_of - INTERVAL 72 HOUR
