-- Records sent by the upsert save, and their distinct keys.
SELECT count(*)::BIGINT AS records_written, count(DISTINCT (video_id, ts))::BIGINT AS distinct_keys
FROM comment_writes WHERE op = 'upsert' AND ts IS NOT NULL
