-- Upserts whose columns expire on their own, read at 2026-04-01.
WITH base AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, ts) AS rn FROM video_comments) WHERE rn = 1
), changes AS (
  SELECT * FROM cell_changes WHERE op = 'upsert' AND ts IS NOT NULL AND len(cols) > 0
    AND list_bool_and([x IN ('comments', 'likes', 'top_terms') FOR x IN cols])
), keys AS (SELECT video_id, ts FROM base UNION SELECT video_id, ts FROM changes), win_comments AS (
  SELECT video_id, ts, val, CASE WHEN ttl > 0 THEN written_at + to_seconds(ttl) END AS exp FROM (
    SELECT video_id, ts, comments AS val, comments_ttl AS ttl, written_at,
           row_number() OVER (PARTITION BY video_id, ts ORDER BY change_id DESC) AS rn
    FROM changes WHERE list_contains(cols, 'comments')
  ) WHERE rn = 1
), win_likes AS (
  SELECT video_id, ts, val, CASE WHEN ttl > 0 THEN written_at + to_seconds(ttl) END AS exp FROM (
    SELECT video_id, ts, likes AS val, likes_ttl AS ttl, written_at,
           row_number() OVER (PARTITION BY video_id, ts ORDER BY change_id DESC) AS rn
    FROM changes WHERE list_contains(cols, 'likes')
  ) WHERE rn = 1
), win_top_terms AS (
  SELECT video_id, ts, val, CASE WHEN ttl > 0 THEN written_at + to_seconds(ttl) END AS exp FROM (
    SELECT video_id, ts, top_terms AS val, top_terms_ttl AS ttl, written_at,
           row_number() OVER (PARTITION BY video_id, ts ORDER BY change_id DESC) AS rn
    FROM changes WHERE list_contains(cols, 'top_terms')
  ) WHERE rn = 1
), cells AS (
  SELECT keys.video_id, keys.ts, base.video_id IS NOT NULL AS held,
    CASE WHEN win_comments.video_id IS NULL THEN base.comments WHEN win_comments.exp IS NULL OR TIMESTAMPTZ '2026-04-01 00:00:00+00' < win_comments.exp THEN win_comments.val END AS comments,
    CASE WHEN win_likes.video_id IS NULL THEN base.likes WHEN win_likes.exp IS NULL OR TIMESTAMPTZ '2026-04-01 00:00:00+00' < win_likes.exp THEN win_likes.val END AS likes,
    CASE WHEN win_top_terms.video_id IS NULL THEN base.top_terms WHEN win_top_terms.exp IS NULL OR TIMESTAMPTZ '2026-04-01 00:00:00+00' < win_top_terms.exp THEN win_top_terms.val END AS top_terms
  FROM keys LEFT JOIN base USING (video_id, ts)
  LEFT JOIN win_comments USING (video_id, ts) LEFT JOIN win_likes USING (video_id, ts) LEFT JOIN win_top_terms USING (video_id, ts)
)
SELECT video_id, ts, comments, likes, top_terms FROM cells
WHERE held OR comments IS NOT NULL OR likes IS NOT NULL OR top_terms IS NOT NULL
