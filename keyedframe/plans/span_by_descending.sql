-- One span per video, newest row first.
SELECT video_id, list({'ts': ts, 'comments': comments, 'likes': likes} ORDER BY ts DESC) AS rows
FROM (SELECT DISTINCT video_id, ts, comments, likes FROM video_comments) GROUP BY video_id
