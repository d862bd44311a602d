-- One net change per key: latest delete, and what the upserts after it leave.
WITH recs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_offset) AS rn0 FROM comment_writes) WHERE rn0 = 1
), good AS (
  SELECT *, coalesce(write_ts, epoch_us(written_at)) AS w,
         CASE WHEN ttl_s > 0 THEN written_at + to_seconds(ttl_s) END AS exp
  FROM recs WHERE ts IS NOT NULL AND (op = 'delete' OR (op = 'upsert' AND set_cols IS NOT NULL AND len(set_cols) > 0
      AND list_bool_and([x IN ('comments', 'likes', 'top_terms', 'attrs') FOR x IN set_cols])))
), del AS (
  SELECT video_id, ts, max(w) FILTER (WHERE op = 'delete') AS d FROM good GROUP BY video_id, ts
), newer AS (
  SELECT good.* FROM good JOIN del USING (video_id, ts)
  WHERE op = 'upsert' AND w > coalesce(d, -9223372036854775807)
), rows_left AS (
  SELECT video_id, ts, CASE WHEN count(exp) = count(*) THEN max(exp) END AS row_expires FROM newer GROUP BY video_id, ts
), win_comments AS (
  SELECT video_id, ts, comments AS val, w, exp FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, ts ORDER BY w DESC, (comments IS NULL) DESC, comments DESC,
                                 (exp IS NULL) DESC, exp DESC) AS rn
    FROM newer WHERE list_contains(set_cols, 'comments')
  ) WHERE rn = 1
), win_likes AS (
  SELECT video_id, ts, likes AS val, w, exp FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, ts ORDER BY w DESC, (likes IS NULL) DESC, likes DESC,
                                 (exp IS NULL) DESC, exp DESC) AS rn
    FROM newer WHERE list_contains(set_cols, 'likes')
  ) WHERE rn = 1
)
SELECT del.video_id, del.ts, del.d AS deleted_w, rows_left.video_id IS NOT NULL AS upserted, row_expires,
  win_comments.val AS comments, win_comments.w AS comments_w, win_comments.exp AS comments_expires,
  win_likes.val AS likes, win_likes.w AS likes_w, win_likes.exp AS likes_expires
FROM del LEFT JOIN rows_left USING (video_id, ts) LEFT JOIN win_comments USING (video_id, ts) LEFT JOIN win_likes USING (video_id, ts)
