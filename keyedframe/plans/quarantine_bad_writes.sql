-- Malformed feed records with the first reason that applies.
WITH recs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_offset) AS rn0 FROM comment_writes) WHERE rn0 = 1
), r AS (
  SELECT feed_offset, video_id,
    CASE WHEN ts IS NULL THEN 'null_ts'
         WHEN op IS NULL OR op NOT IN ('upsert', 'delete') THEN 'bad_op'
         WHEN op = 'upsert' AND (set_cols IS NULL OR len(set_cols) = 0) THEN 'no_columns'
         WHEN op = 'upsert' AND NOT list_bool_and([x IN ('comments', 'likes', 'top_terms', 'attrs') FOR x IN set_cols])
           THEN 'unknown_column' END AS reason
  FROM recs
)
SELECT * FROM r WHERE reason IS NOT NULL
