-- Next-fit batches per video in feed order: start at 20 bytes, cap 51,200.
WITH RECURSIVE recs AS (
  SELECT feed_offset, video_id,
    (64 + coalesce(list_sum([coalesce(strlen(x), 0) FOR x IN top_terms]), 0)
        + coalesce(list_sum([coalesce(strlen(x), 0) FOR x IN map_keys(attrs)]), 0)
        + coalesce(list_sum([coalesce(strlen(x), 0) FOR x IN map_values(attrs)]), 0))::BIGINT AS size
  FROM (SELECT DISTINCT ON (feed_offset) * FROM comment_writes) WHERE ts IS NOT NULL
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY feed_offset) AS rn FROM recs
), packed AS (
  SELECT video_id, rn, feed_offset, size, 0 AS batch_no, 20 + size AS fill FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.video_id, o.rn, o.feed_offset, o.size,
    CASE WHEN p.fill + o.size > 51200 THEN p.batch_no + 1 ELSE p.batch_no END,
    CASE WHEN p.fill + o.size > 51200 THEN 20 + o.size ELSE p.fill + o.size END
  FROM packed p JOIN ordered o ON o.video_id = p.video_id AND o.rn = p.rn + 1
)
SELECT feed_offset, video_id, size, batch_no::INTEGER AS batch_no FROM packed
