-- Each video with its view series.
SELECT v.video_id, any_value(title) AS title,
  coalesce(list({'ts': ts, 'views': views, 'device': device} ORDER BY ts) FILTER (WHERE ts IS NOT NULL), []) AS rows
FROM videos v LEFT JOIN video_views USING (video_id) GROUP BY v.video_id
