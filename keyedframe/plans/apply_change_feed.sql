-- The table after the whole feed, live at 2026-04-01.
WITH recs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_offset) AS rn0 FROM comment_writes) WHERE rn0 = 1
), good AS (
  SELECT *, coalesce(write_ts, epoch_us(written_at)) AS w,
         CASE WHEN ttl_s > 0 THEN written_at + to_seconds(ttl_s) END AS exp
  FROM recs
  WHERE ts IS NOT NULL AND (op = 'delete' OR (op = 'upsert' AND set_cols IS NOT NULL AND len(set_cols) > 0
      AND list_bool_and([x IN ('comments', 'likes', 'top_terms', 'attrs') FOR x IN set_cols])))
), base AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, ts) AS rn1 FROM video_comments) WHERE rn1 = 1
), keys AS (
  SELECT video_id, ts FROM base UNION SELECT video_id, ts FROM good
), del AS (
  SELECT video_id, ts, max(w) AS d FROM good WHERE op = 'delete' GROUP BY video_id, ts
), live AS (
  SELECT g.video_id, g.ts, max(g.w) AS lw FROM good g
  WHERE g.op = 'upsert' AND (g.exp IS NULL OR TIMESTAMPTZ '2026-04-01 00:00:00+00' < g.exp) GROUP BY g.video_id, g.ts
),
win_comments AS (
  SELECT video_id, ts, comments AS val, w, exp FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, ts ORDER BY w DESC, (comments IS NULL) DESC, comments DESC) AS rn
    FROM good WHERE op = 'upsert' AND list_contains(set_cols, 'comments')
  ) WHERE rn = 1
),
win_likes AS (
  SELECT video_id, ts, likes AS val, w, exp FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, ts ORDER BY w DESC, (likes IS NULL) DESC, likes DESC) AS rn
    FROM good WHERE op = 'upsert' AND list_contains(set_cols, 'likes')
  ) WHERE rn = 1
),
win_top_terms AS (
  SELECT video_id, ts, top_terms AS val, w, exp FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, ts ORDER BY w DESC, (top_terms IS NULL) DESC, top_terms DESC) AS rn
    FROM good WHERE op = 'upsert' AND list_contains(set_cols, 'top_terms')
  ) WHERE rn = 1
),
win_attrs AS (
  SELECT video_id, ts, attrs AS val, w, exp FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, ts ORDER BY w DESC, (attrs IS NULL) DESC, list_sort(map_entries(attrs)) DESC) AS rn
    FROM good WHERE op = 'upsert' AND list_contains(set_cols, 'attrs')
  ) WHERE rn = 1
),
applied AS (
SELECT keys.video_id, keys.ts,
  CASE WHEN win_comments.w > coalesce(del.d, -9223372036854775807)
       THEN CASE WHEN win_comments.exp IS NULL OR TIMESTAMPTZ '2026-04-01 00:00:00+00' < win_comments.exp THEN win_comments.val END
       WHEN win_comments.w IS NULL AND del.d IS NULL THEN base.comments END AS comments,
  CASE WHEN win_comments.w > coalesce(del.d, -9223372036854775807) THEN win_comments.w END AS comments__version,
  CASE WHEN win_comments.w > coalesce(del.d, -9223372036854775807) THEN win_comments.exp END AS comments__expires,
  CASE WHEN win_likes.w > coalesce(del.d, -9223372036854775807)
       THEN CASE WHEN win_likes.exp IS NULL OR TIMESTAMPTZ '2026-04-01 00:00:00+00' < win_likes.exp THEN win_likes.val END
       WHEN win_likes.w IS NULL AND del.d IS NULL THEN base.likes END AS likes,
  CASE WHEN win_likes.w > coalesce(del.d, -9223372036854775807) THEN win_likes.w END AS likes__version,
  CASE WHEN win_likes.w > coalesce(del.d, -9223372036854775807) THEN win_likes.exp END AS likes__expires,
  CASE WHEN win_top_terms.w > coalesce(del.d, -9223372036854775807)
       THEN CASE WHEN win_top_terms.exp IS NULL OR TIMESTAMPTZ '2026-04-01 00:00:00+00' < win_top_terms.exp THEN win_top_terms.val END
       WHEN win_top_terms.w IS NULL AND del.d IS NULL THEN base.top_terms END AS top_terms,
  CASE WHEN win_top_terms.w > coalesce(del.d, -9223372036854775807) THEN win_top_terms.w END AS top_terms__version,
  CASE WHEN win_top_terms.w > coalesce(del.d, -9223372036854775807) THEN win_top_terms.exp END AS top_terms__expires,
  CASE WHEN win_attrs.w > coalesce(del.d, -9223372036854775807)
       THEN CASE WHEN win_attrs.exp IS NULL OR TIMESTAMPTZ '2026-04-01 00:00:00+00' < win_attrs.exp THEN win_attrs.val END
       WHEN win_attrs.w IS NULL AND del.d IS NULL THEN base.attrs END AS attrs,
  CASE WHEN win_attrs.w > coalesce(del.d, -9223372036854775807) THEN win_attrs.w END AS attrs__version,
  CASE WHEN win_attrs.w > coalesce(del.d, -9223372036854775807) THEN win_attrs.exp END AS attrs__expires,
  CASE WHEN del.d IS NULL THEN base.total_views END AS total_views,
  CASE WHEN del.d IS NULL THEN base.ratings END AS ratings,
  (base.video_id IS NOT NULL AND del.d IS NULL) OR live.lw > coalesce(del.d, -9223372036854775807) AS present
FROM keys
LEFT JOIN base USING (video_id, ts)
LEFT JOIN del USING (video_id, ts)
LEFT JOIN live USING (video_id, ts)
LEFT JOIN win_comments USING (video_id, ts)
LEFT JOIN win_likes USING (video_id, ts)
LEFT JOIN win_top_terms USING (video_id, ts)
LEFT JOIN win_attrs USING (video_id, ts)
)
SELECT video_id, ts, comments, likes, total_views, top_terms, ratings, attrs FROM applied WHERE present
