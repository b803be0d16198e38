WITH {{messages}}
SELECT seq, received_at, type, id, kind, size, size_clamped, band
FROM announcements
WHERE received_at > TIMESTAMPTZ '2024-02-04 23:59:00+00' AND received_at <= TIMESTAMPTZ '2024-02-05 00:00:00+00'
