-- Each comment snapshot with the latest views known by then.
WITH base AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, ts) AS rn FROM video_comments) WHERE rn = 1
), known AS (SELECT video_id, ts, views FROM video_views WHERE views IS NOT NULL)
SELECT base.video_id, base.ts, comments, known.ts AS views_ts, views,
  CASE WHEN comments >= 0 AND views > 0 THEN comments / views END AS comments_per_view
FROM base ASOF LEFT JOIN known ON base.video_id = known.video_id AND base.ts >= known.ts
