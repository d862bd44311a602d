-- Positional records of the distinct (video_id, ts, comments) rows.
SELECT struct_pack(_1 := video_id, _2 := ts, _3 := comments) AS rec
FROM (SELECT DISTINCT video_id, ts, comments FROM video_comments)
