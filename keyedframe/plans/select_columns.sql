-- Ordered projection of the distinct rows.
SELECT ts, video_id, likes FROM (SELECT DISTINCT video_id, ts, likes FROM video_comments)
