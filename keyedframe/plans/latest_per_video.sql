-- The snapshot with the greatest ts per video.
SELECT video_id, ts, comments, likes, top_terms
FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY ts DESC) AS rn FROM video_comments)
WHERE rn = 1
