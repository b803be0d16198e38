WITH {{sighted_outputs}}
SELECT seq, vout, val, kind FROM sighted_outputs
