WITH {{sightings}},
{{enriched}}
SELECT seq, seen_at, extra, fee, priority FROM enriched
