-- video_comments without the cells that deletes name.
WITH base AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, ts) AS rn FROM video_comments) WHERE rn = 1
), named AS (
  SELECT DISTINCT video_id, ts, unnest(cols) AS col FROM cell_changes
  WHERE op = 'delete' AND ts IS NOT NULL AND len(cols) > 0
    AND list_bool_and([x IN ('comments', 'likes', 'total_views', 'top_terms', 'ratings', 'attrs') FOR x IN cols])
), lists AS (SELECT video_id, ts, list(col) AS cleared FROM named GROUP BY video_id, ts)
SELECT video_id, ts,
  CASE WHEN NOT coalesce(list_contains(cleared, 'comments'), false) THEN comments END AS comments,
  CASE WHEN NOT coalesce(list_contains(cleared, 'likes'), false) THEN likes END AS likes,
  CASE WHEN NOT coalesce(list_contains(cleared, 'total_views'), false) THEN total_views END AS total_views,
  CASE WHEN NOT coalesce(list_contains(cleared, 'top_terms'), false) THEN top_terms END AS top_terms,
  CASE WHEN NOT coalesce(list_contains(cleared, 'ratings'), false) THEN ratings END AS ratings,
  CASE WHEN NOT coalesce(list_contains(cleared, 'attrs'), false) THEN attrs END AS attrs
FROM base LEFT JOIN lists USING (video_id, ts)
