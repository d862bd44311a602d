-- Keys on which the standby export and the main table disagree.
WITH m AS (
  SELECT DISTINCT video_id, ts, {'comments': comments, 'likes': likes, 'total_views': total_views} AS main FROM video_comments
), s AS (
  SELECT DISTINCT video_id, ts, {'comments': comments, 'likes': likes, 'total_views': total_views} AS standby FROM standby_comments
), compared AS (
  SELECT video_id, ts, main, standby, m.ts IS NOT NULL AS in_main, s.ts IS NOT NULL AS in_standby,
    list_filter([
      CASE WHEN main.comments IS DISTINCT FROM standby.comments THEN 'comments' END,
      CASE WHEN main.likes IS DISTINCT FROM standby.likes THEN 'likes' END,
      CASE WHEN main.total_views IS DISTINCT FROM standby.total_views THEN 'total_views' END
    ], lambda x: x IS NOT NULL) AS unequal
  FROM m FULL JOIN s USING (video_id, ts)
)
SELECT video_id, ts, CASE WHEN NOT in_standby THEN 'missing' WHEN NOT in_main THEN 'extra' ELSE 'changed' END AS status,
  CASE WHEN in_main AND in_standby THEN unequal END AS differing, main, standby
FROM compared WHERE NOT in_main OR NOT in_standby OR len(unequal) > 0
