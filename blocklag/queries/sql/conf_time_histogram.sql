WITH {{week}},
{{buckets}}
SELECT *, row_number() OVER (ORDER BY list_position({{kinds}}, kind), col)::INT AS position FROM buckets
