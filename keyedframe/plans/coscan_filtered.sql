-- Busy comment rows (>= 1000) and large view rows (>= 10000) per video.
WITH s AS (
  SELECT video_id, list(struct_pack(ts := ts, comments := comments) ORDER BY ts) AS busy
  FROM (SELECT DISTINCT video_id, ts, comments FROM video_comments WHERE comments >= 1000) GROUP BY video_id
), w AS (
  SELECT video_id, list(struct_pack(ts := ts, views := views) ORDER BY ts) AS big
  FROM video_views WHERE views >= 10000 GROUP BY video_id
)
SELECT coalesce(s.video_id, w.video_id) AS video_id, coalesce(s.busy, []) AS busy, coalesce(w.big, []) AS big
FROM s FULL OUTER JOIN w ON s.video_id = w.video_id
