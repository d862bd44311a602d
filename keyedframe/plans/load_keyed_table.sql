-- One row per distinct (video_id, ts), all columns as stored.
SELECT video_id, ts, comments, likes, total_views, top_terms, ratings, attrs
FROM (SELECT *, row_number() OVER (PARTITION BY video_id, ts) AS rn FROM video_comments)
WHERE rn = 1
