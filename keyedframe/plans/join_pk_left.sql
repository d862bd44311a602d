-- Every request with its exact comment row or null.
WITH c AS (
  SELECT DISTINCT video_id, ts, struct_pack(comments := comments, likes := likes, total_views := total_views) AS row
  FROM video_comments
)
SELECT p.request_id, p.video_id, p.ts, c.row
FROM probe_requests p LEFT JOIN c ON p.video_id = c.video_id AND p.ts = c.ts
