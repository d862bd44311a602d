-- Listed columns written (null clears), unlisted kept; highest feed_offset per cell.
SELECT video_id, ts, comments, likes, total_views, top_terms, ratings, attrs FROM (
WITH recs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_offset) AS rn0 FROM comment_writes) WHERE rn0 = 1
), base AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, ts) AS rn1 FROM video_comments) WHERE rn1 = 1
),
ch AS (
  SELECT *, coalesce(write_ts, epoch_us(written_at)) AS w,
         CASE WHEN ttl_s > 0 THEN written_at + to_seconds(ttl_s) END AS exp
  FROM recs WHERE op = 'upsert' AND ts IS NOT NULL AND (op = 'delete' OR (op = 'upsert' AND set_cols IS NOT NULL AND len(set_cols) > 0
      AND list_bool_and([x IN ('comments', 'likes', 'top_terms', 'attrs') FOR x IN set_cols])))
),
keys AS (SELECT video_id, ts FROM base UNION SELECT video_id, ts FROM ch),
latest AS (
  SELECT video_id, ts, exp FROM (SELECT *, row_number() OVER (PARTITION BY video_id, ts ORDER BY feed_offset DESC) AS rn FROM ch) WHERE rn = 1
),
win_comments AS (
  SELECT video_id, ts, comments AS val, exp FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, ts ORDER BY feed_offset DESC) AS rn
    FROM ch WHERE list_contains(set_cols, 'comments')
  ) WHERE rn = 1
),
win_likes AS (
  SELECT video_id, ts, likes AS val, exp FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, ts ORDER BY feed_offset DESC) AS rn
    FROM ch WHERE list_contains(set_cols, 'likes')
  ) WHERE rn = 1
),
win_top_terms AS (
  SELECT video_id, ts, top_terms AS val, exp FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, ts ORDER BY feed_offset DESC) AS rn
    FROM ch WHERE list_contains(set_cols, 'top_terms')
  ) WHERE rn = 1
),
win_attrs AS (
  SELECT video_id, ts, attrs AS val, exp FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, ts ORDER BY feed_offset DESC) AS rn
    FROM ch WHERE list_contains(set_cols, 'attrs')
  ) WHERE rn = 1
)
SELECT keys.video_id, keys.ts,
  CASE WHEN win_comments.video_id IS NOT NULL THEN win_comments.val ELSE base.comments END AS comments,
  CASE WHEN win_likes.video_id IS NOT NULL THEN win_likes.val ELSE base.likes END AS likes,
  CASE WHEN win_top_terms.video_id IS NOT NULL THEN win_top_terms.val ELSE base.top_terms END AS top_terms,
  CASE WHEN win_attrs.video_id IS NOT NULL THEN win_attrs.val ELSE base.attrs END AS attrs,
  base.total_views, base.ratings
FROM keys LEFT JOIN base USING (video_id, ts)
LEFT JOIN latest USING (video_id, ts)
LEFT JOIN win_comments USING (video_id, ts)
LEFT JOIN win_likes USING (video_id, ts)
LEFT JOIN win_top_terms USING (video_id, ts)
LEFT JOIN win_attrs USING (video_id, ts)
)
