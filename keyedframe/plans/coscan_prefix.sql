-- Video row and ordered comment list per video in either table.
WITH s AS (
  SELECT video_id, list(struct_pack(ts := ts, comments := comments) ORDER BY ts) AS comments
  FROM (SELECT DISTINCT video_id, ts, comments FROM video_comments) GROUP BY video_id
), v AS (SELECT video_id, struct_pack(title := title, channel_id := channel_id) AS video FROM videos)
SELECT coalesce(v.video_id, s.video_id) AS video_id, v.video, coalesce(s.comments, []) AS comments
FROM v FULL OUTER JOIN s ON v.video_id = s.video_id
