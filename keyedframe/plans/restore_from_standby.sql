-- The feed and one save of the standby export, applied together and read at 2026-04-01.
WITH recs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_offset) AS rn0 FROM comment_writes) WHERE rn0 = 1
), good AS (
  SELECT *, coalesce(write_ts, epoch_us(written_at)) AS w,
         CASE WHEN ttl_s > 0 THEN written_at + to_seconds(ttl_s) END AS exp
  FROM recs WHERE ts IS NOT NULL AND (op = 'delete' OR (op = 'upsert' AND set_cols IS NOT NULL AND len(set_cols) > 0
      AND list_bool_and([x IN ('comments', 'likes', 'top_terms', 'attrs') FOR x IN set_cols])))
), writes AS (
  SELECT video_id, ts, op, set_cols, comments, likes, w, exp FROM good
  UNION ALL
  SELECT DISTINCT video_id, ts, 'upsert', ['comments', 'likes'], comments, likes,
         epoch_us(TIMESTAMPTZ '2026-02-15 00:00:00+00'), TIMESTAMPTZ '2026-03-01 00:00:00+00' + to_days(90)
  FROM standby_comments
), base AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, ts) AS rn1 FROM video_comments) WHERE rn1 = 1
), keys AS (
  SELECT video_id, ts, max(w) FILTER (WHERE op = 'delete') AS d FROM
    (SELECT video_id, ts, op, w FROM writes UNION ALL SELECT video_id, ts, NULL, NULL FROM base) GROUP BY video_id, ts
), live AS (
  SELECT video_id, ts, max(w) AS lw FROM writes
  WHERE op = 'upsert' AND (exp IS NULL OR TIMESTAMPTZ '2026-04-01 00:00:00+00' < exp) GROUP BY video_id, ts
), upserts AS (SELECT * FROM writes WHERE op = 'upsert'), win_comments AS (
  SELECT video_id, ts, comments AS val, w, exp FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, ts ORDER BY w DESC, (comments IS NULL) DESC, comments DESC,
                                 (exp IS NULL) DESC, exp DESC) AS rn
    FROM upserts WHERE list_contains(set_cols, 'comments')
  ) WHERE rn = 1
), win_likes AS (
  SELECT video_id, ts, likes AS val, w, exp FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, ts ORDER BY w DESC, (likes IS NULL) DESC, likes DESC,
                                 (exp IS NULL) DESC, exp DESC) AS rn
    FROM upserts WHERE list_contains(set_cols, 'likes')
  ) WHERE rn = 1
), cells AS (
  SELECT keys.video_id, keys.ts, base.video_id IS NOT NULL AND d IS NULL AS held, lw > coalesce(d, -9223372036854775807) AS written,
    c.w > coalesce(d, -9223372036854775807) AND (c.exp IS NULL OR TIMESTAMPTZ '2026-04-01 00:00:00+00' < c.exp) AS c_live,
    l.w > coalesce(d, -9223372036854775807) AND (l.exp IS NULL OR TIMESTAMPTZ '2026-04-01 00:00:00+00' < l.exp) AS l_live,
    c.val AS c, c.w AS cw, c.exp AS ce, l.val AS l, l.w AS lw2,
    CASE WHEN d IS NULL THEN base.comments END AS bc, CASE WHEN d IS NULL THEN base.likes END AS bl
  FROM keys LEFT JOIN base USING (video_id, ts) LEFT JOIN live USING (video_id, ts)
  LEFT JOIN win_comments c USING (video_id, ts) LEFT JOIN win_likes l USING (video_id, ts)
)
SELECT video_id, ts, CASE WHEN cw IS NULL THEN bc WHEN c_live THEN c END AS comments,
  CASE WHEN lw2 IS NULL THEN bl WHEN l_live THEN l END AS likes,
  CASE WHEN c_live AND c IS NOT NULL THEN cw END AS comments_written,
  CASE WHEN c_live AND c IS NOT NULL THEN
    CAST(floor((epoch_us(ce) - epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00')) / 1000000) AS INTEGER) END AS comments_ttl
FROM cells WHERE held OR written
