-- One span per (video_id, UTC day): distinct (ts, comments) rows ascending by ts.
SELECT video_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       list(struct_pack(ts := ts, comments := comments) ORDER BY ts) AS rows
FROM (SELECT DISTINCT video_id, ts, comments FROM video_comments)
GROUP BY video_id, day
