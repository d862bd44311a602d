-- Change in views since the previous snapshot of the same video.
SELECT video_id, ts,
       lag(ts) OVER w AS prev_ts,
       views - lag(views) OVER w AS views_delta
FROM video_views WINDOW w AS (PARTITION BY video_id ORDER BY ts)
