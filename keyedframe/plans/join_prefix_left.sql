-- Every video with its ordered distinct comment rows, [] when none.
WITH s AS (
  SELECT video_id, list(struct_pack(ts := ts, comments := comments) ORDER BY ts) AS rows
  FROM (SELECT DISTINCT video_id, ts, comments FROM video_comments) GROUP BY video_id
)
SELECT v.video_id, v.title, coalesce(s.rows, []) AS rows FROM videos v LEFT JOIN s ON v.video_id = s.video_id
