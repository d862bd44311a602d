-- First 25 distinct rows by (video_id, ts), byte order.
SELECT video_id, ts, comments
FROM (SELECT DISTINCT video_id, ts, comments FROM video_comments)
ORDER BY video_id, ts
LIMIT 25
