-- (video_id, ts, comments) tuples; the highest feed_offset per key wins.
WITH recs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_offset) AS rn0 FROM comment_writes) WHERE rn0 = 1
), base AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, ts) AS rn1 FROM video_comments) WHERE rn1 = 1
),
ch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, ts ORDER BY feed_offset DESC) AS rn
                 FROM recs WHERE op = 'upsert' AND ts IS NOT NULL AND list_contains(set_cols, 'comments')) WHERE rn = 1
)
SELECT coalesce(ch.video_id, base.video_id) AS video_id, coalesce(ch.ts, base.ts) AS ts,
  CASE WHEN ch.video_id IS NOT NULL THEN ch.comments ELSE base.comments END AS comments,
  base.likes
FROM ch FULL OUTER JOIN base ON ch.video_id = base.video_id AND ch.ts = base.ts
