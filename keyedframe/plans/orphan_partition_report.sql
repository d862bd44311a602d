-- Videos missing from at least one of the three tables.
WITH ids AS (
  SELECT video_id FROM videos UNION SELECT video_id FROM video_comments UNION SELECT video_id FROM video_views
), c AS (SELECT video_id, count(DISTINCT ts)::BIGINT AS n FROM video_comments GROUP BY video_id),
w AS (SELECT video_id, count(DISTINCT ts)::BIGINT AS n FROM video_views GROUP BY video_id),
r AS (
  SELECT ids.video_id,
         v.video_id IS NOT NULL AS in_videos, c.video_id IS NOT NULL AS in_comments, w.video_id IS NOT NULL AS in_views,
         coalesce(c.n, 0) AS comment_rows, coalesce(w.n, 0) AS view_rows
  FROM ids LEFT JOIN videos v USING (video_id) LEFT JOIN c USING (video_id) LEFT JOIN w USING (video_id)
)
SELECT * FROM r WHERE NOT (in_videos AND in_comments AND in_views)
