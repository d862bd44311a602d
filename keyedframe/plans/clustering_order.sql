-- Position of each distinct row within its video, both directions.
SELECT video_id, ts,
       row_number() OVER (PARTITION BY video_id ORDER BY ts)::INTEGER AS pos,
       row_number() OVER (PARTITION BY video_id ORDER BY ts DESC)::INTEGER AS pos_desc
FROM (SELECT DISTINCT video_id, ts FROM video_comments)
