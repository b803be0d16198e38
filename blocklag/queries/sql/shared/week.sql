{{history_end}},
{{statuses}}
