-- Full outer alignment of comments and views on (video_id, ts).
WITH c AS (SELECT DISTINCT video_id, ts, struct_pack(comments := comments, likes := likes) AS c FROM video_comments),
v AS (SELECT video_id, ts, struct_pack(views := views, device := device) AS v FROM video_views)
SELECT coalesce(c.video_id, v.video_id) AS video_id, coalesce(c.ts, v.ts) AS ts, c.c, v.v
FROM c FULL OUTER JOIN v ON c.video_id = v.video_id AND c.ts = v.ts
