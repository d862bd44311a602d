-- 64-bit engagement sum of the distinct rows.
SELECT video_id, ts, comments::BIGINT + likes AS engagement
FROM (SELECT DISTINCT video_id, ts, comments, likes FROM video_comments)
