-- One span per video: distinct (ts, comments, likes) rows ascending by ts.
SELECT video_id, list(struct_pack(ts := ts, comments := comments, likes := likes) ORDER BY ts) AS rows
FROM (SELECT DISTINCT video_id, ts, comments, likes FROM video_comments)
GROUP BY video_id
