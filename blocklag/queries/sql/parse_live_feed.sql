WITH {{messages}}
SELECT seq, if(o.body IS NULL, 'malformed', coalesce(type, 'other')) AS route, id, kind, size, sent_at
FROM objects o LEFT JOIN announcements USING (seq)
