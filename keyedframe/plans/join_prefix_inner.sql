-- Videos with their ordered distinct comment rows.
WITH s AS (
  SELECT video_id, list(struct_pack(ts := ts, comments := comments) ORDER BY ts) AS rows
  FROM (SELECT DISTINCT video_id, ts, comments FROM video_comments) GROUP BY video_id
)
SELECT v.video_id, v.title, s.rows FROM videos v JOIN s ON v.video_id = s.video_id
