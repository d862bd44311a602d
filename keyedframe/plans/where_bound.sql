-- Clustering range [2026-02-01, 2026-02-08) and comments >= 100.
SELECT DISTINCT video_id, ts, likes
FROM video_comments
WHERE ts >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-02-08 00:00:00+00'
  AND comments >= 100
