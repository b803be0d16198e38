WITH {{sighted_outputs}}
SELECT seq, {{derived_kind}} AS derived_kind, coalesce(a.kind, derived_kind) AS kind, a.kind = derived_kind AS agrees
FROM accepted a JOIN class_counts USING (seq)
