-- Upserts none of whose listed cells is (or ties) the winning write.
WITH recs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_offset) AS rn0 FROM comment_writes) WHERE rn0 = 1
), good AS (
  SELECT *, coalesce(write_ts, epoch_us(written_at)) AS w FROM recs
  WHERE op = 'upsert' AND ts IS NOT NULL AND (op = 'delete' OR (op = 'upsert' AND set_cols IS NOT NULL AND len(set_cols) > 0
      AND list_bool_and([x IN ('comments', 'likes', 'top_terms', 'attrs') FOR x IN set_cols])))
), ranked AS (
  SELECT *, CASE WHEN list_contains(set_cols, 'comments') THEN rank() OVER (PARTITION BY video_id, ts, list_contains(set_cols, 'comments') ORDER BY w DESC, (comments IS NULL) DESC, comments DESC) END AS r_comments,
    CASE WHEN list_contains(set_cols, 'likes') THEN rank() OVER (PARTITION BY video_id, ts, list_contains(set_cols, 'likes') ORDER BY w DESC, (likes IS NULL) DESC, likes DESC) END AS r_likes,
    CASE WHEN list_contains(set_cols, 'top_terms') THEN rank() OVER (PARTITION BY video_id, ts, list_contains(set_cols, 'top_terms') ORDER BY w DESC, (top_terms IS NULL) DESC, top_terms DESC) END AS r_top_terms,
    CASE WHEN list_contains(set_cols, 'attrs') THEN rank() OVER (PARTITION BY video_id, ts, list_contains(set_cols, 'attrs') ORDER BY w DESC, (attrs IS NULL) DESC, list_sort(map_entries(attrs)) DESC) END AS r_attrs
  FROM good
)
SELECT feed_offset, video_id, ts, (epoch_us(written_at) - w) / 1e6 AS lateness_s
FROM ranked
WHERE coalesce(r_comments, 2) > 1 AND coalesce(r_likes, 2) > 1 AND coalesce(r_top_terms, 2) > 1 AND coalesce(r_attrs, 2) > 1
