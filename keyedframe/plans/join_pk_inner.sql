-- Requests with their exact (video_id, ts) comment row.
WITH c AS (SELECT DISTINCT video_id, ts, comments, likes, total_views FROM video_comments)
SELECT p.request_id, p.video_id, p.ts,
       struct_pack(comments := c.comments, likes := c.likes, total_views := c.total_views) AS row
FROM probe_requests p JOIN c ON p.video_id = c.video_id AND p.ts = c.ts
