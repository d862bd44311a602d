-- Counter add, list append and map put in feed_offset order.
WITH recs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_offset) AS rn0 FROM comment_writes) WHERE rn0 = 1
), base AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, ts) AS rn1 FROM video_comments) WHERE rn1 = 1
),
up AS (SELECT * FROM recs WHERE op = 'upsert' AND ts IS NOT NULL),
keys AS (SELECT video_id, ts FROM base UNION SELECT video_id, ts FROM up),
adds AS (SELECT video_id, ts, sum(comments)::BIGINT AS s FROM up GROUP BY video_id, ts),
terms AS (
  SELECT video_id, ts, flatten(list(top_terms ORDER BY o)) AS t FROM (
    SELECT video_id, ts, top_terms, -1 AS o FROM base WHERE top_terms IS NOT NULL
    UNION ALL SELECT video_id, ts, top_terms, feed_offset FROM up WHERE top_terms IS NOT NULL
  ) GROUP BY video_id, ts
),
entries AS (
  SELECT video_id, ts, unnest(map_entries(attrs)) AS e, o FROM (
    SELECT video_id, ts, attrs, -1 AS o FROM base WHERE attrs IS NOT NULL
    UNION ALL SELECT video_id, ts, attrs, feed_offset FROM up WHERE attrs IS NOT NULL
  )
),
lastv AS (
  SELECT video_id, ts, e.key AS k, arg_max_null(e.value, o) AS v FROM entries GROUP BY video_id, ts, e.key
),
maps AS (SELECT video_id, ts, map_from_entries(list(struct_pack(key := k, value := v))) AS m FROM lastv GROUP BY video_id, ts)
SELECT keys.video_id, keys.ts,
  CASE WHEN adds.s IS NULL THEN base.comments::BIGINT ELSE coalesce(base.comments, 0)::BIGINT + adds.s END AS comments,
  CASE WHEN len(terms.t) > 0 THEN terms.t END AS top_terms,
  CASE WHEN cardinality(maps.m) > 0 THEN maps.m END AS attrs
FROM keys LEFT JOIN base USING (video_id, ts) LEFT JOIN adds USING (video_id, ts)
LEFT JOIN terms USING (video_id, ts) LEFT JOIN maps USING (video_id, ts)
