WITH {{week}},
{{stats}}
SELECT * FROM stats
