WITH {{messages}}
SELECT type, kind, band, count(*) AS messages, count(DISTINCT id) AS ids, avg(size_clamped) AS avg_size_clamped
FROM announcements
GROUP BY ALL
