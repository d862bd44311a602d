-- Video row, comment series and view series per video in any table.
WITH ids AS (
  SELECT video_id FROM videos UNION SELECT video_id FROM video_comments UNION SELECT video_id FROM video_views
), s AS (
  SELECT video_id, list(struct_pack(ts := ts, comments := comments) ORDER BY ts) AS comments
  FROM (SELECT DISTINCT video_id, ts, comments FROM video_comments) GROUP BY video_id
), w AS (
  SELECT video_id, list(struct_pack(ts := ts, views := views) ORDER BY ts) AS views
  FROM video_views GROUP BY video_id
)
SELECT ids.video_id,
       CASE WHEN v.video_id IS NOT NULL THEN struct_pack(title := v.title) END AS video,
       coalesce(s.comments, []) AS comments,
       coalesce(w.views, []) AS views
FROM ids LEFT JOIN videos v USING (video_id) LEFT JOIN s USING (video_id) LEFT JOIN w USING (video_id)
