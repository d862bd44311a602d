-- Channels by the latest views of their videos in each month, ranked within their country.
WITH latest AS (
  SELECT video_id, CAST(date_trunc('month', ts) AS DATE) AS month, max_by(views, ts) AS views
  FROM video_views WHERE views IS NOT NULL GROUP BY ALL
), totals AS (
  SELECT month, c.channel_id, any_value(c.country) AS country, count(*) AS videos, CAST(sum(views) AS DECIMAL(38, 0)) AS views
  FROM latest LEFT JOIN videos v USING (video_id) LEFT JOIN channels c ON c.channel_id = v.channel_id
  GROUP BY month, c.channel_id
)
SELECT month, channel_id, country, videos, views,
  CASE WHEN channel_id IS NOT NULL THEN
    rank() OVER (PARTITION BY month, channel_id IS NULL, country ORDER BY views DESC) END AS rank
FROM totals
