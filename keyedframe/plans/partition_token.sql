-- First 15 hex digits of md5(video_id) as an unsigned integer.
SELECT video_id, ('0x' || substr(md5(video_id), 1, 15))::BIGINT AS token FROM videos
