WITH {{sightings}},
{{enriched}}
SELECT seq, extra, polled_at, fee, priority FROM enriched
