-- video_views unchanged.
SELECT video_id, ts, views, watch_seconds, device FROM video_views
