-- Insert if not exists, in feed_offset order; the applied inserts.
WITH recs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_offset) AS rn0 FROM comment_writes) WHERE rn0 = 1
),
cand AS (
  SELECT * FROM recs r WHERE op = 'upsert' AND ts IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM video_comments c WHERE c.video_id = r.video_id AND c.ts = r.ts)
), first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, ts ORDER BY feed_offset) AS rn FROM cand) WHERE rn = 1
)
SELECT video_id, ts, feed_offset,
  CASE WHEN list_contains(set_cols, 'comments') THEN comments END AS comments,
  CASE WHEN list_contains(set_cols, 'likes') THEN likes END AS likes
FROM first
