-- The target holds exactly the source rows of videos.
SELECT video_id, channel_id, title, published_at, category, duration_s, is_live, tags FROM videos
