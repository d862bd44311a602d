-- Distinct rows not deleted by a feed delete, in partitions of known videos.
SELECT DISTINCT c.video_id, c.ts, c.comments FROM video_comments c
WHERE c.video_id IN (SELECT video_id FROM videos)
  AND NOT EXISTS (SELECT 1 FROM comment_writes w WHERE w.op = 'delete' AND w.ts IS NOT NULL
                  AND w.video_id = c.video_id AND w.ts = c.ts)
