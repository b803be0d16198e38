WITH {{week}},
{{stats}},
{{buckets}}
SELECT * FROM stats JOIN nested_buckets USING (kind)
