-- Busy (>= 1000) snapshot count and latest busy snapshot per video.
WITH ids AS (SELECT video_id FROM videos UNION SELECT video_id FROM video_comments),
b AS (
  SELECT video_id, count(*)::BIGINT AS n, max(ts) AS last_ts, arg_max(comments, ts) AS last_c
  FROM (SELECT DISTINCT video_id, ts, comments FROM video_comments WHERE comments >= 1000) GROUP BY video_id
)
SELECT ids.video_id, v.video_id IS NOT NULL AS in_videos, coalesce(b.n, 0) AS busy_rows,
       b.last_ts AS last_busy_ts, b.last_c AS last_busy_comments
FROM ids LEFT JOIN videos v USING (video_id) LEFT JOIN b USING (video_id)
