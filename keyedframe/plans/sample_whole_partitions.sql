-- Whole partitions with token < 2^60 / 16.
SELECT DISTINCT video_id, ts, comments, ('0x' || substr(md5(video_id), 1, 15))::BIGINT AS token
FROM video_comments
WHERE ('0x' || substr(md5(video_id), 1, 15))::BIGINT < (1::BIGINT << 56)
