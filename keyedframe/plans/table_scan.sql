-- Every row of videos, all eight columns as stored.
SELECT video_id, channel_id, title, published_at, category, duration_s, is_live, tags
FROM videos
