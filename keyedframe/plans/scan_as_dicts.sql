-- Named records of the distinct rows, maps kept whole.
SELECT struct_pack(video_id := video_id, ts := ts, comments := comments, attrs := attrs) AS rec
FROM (SELECT *, row_number() OVER (PARTITION BY video_id, ts) AS rn FROM video_comments)
WHERE rn = 1
