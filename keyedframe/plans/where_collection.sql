-- attrs['client'] = 'web' and 5.0 in ratings; must_terms = 'ar' in top_terms.
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY video_id, ts) AS rn FROM video_comments
)
SELECT video_id, ts, coalesce(list_contains(top_terms, 'ar'), false) AS must_terms
FROM d
WHERE rn = 1 AND attrs['client'] = 'web' AND list_contains(ratings, 5.0)
