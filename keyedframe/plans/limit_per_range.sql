-- First 100 distinct rows of each of 16 token slices by (token, video_id, ts).
WITH t AS (
  SELECT DISTINCT video_id, ts, ('0x' || substr(md5(video_id), 1, 15))::BIGINT AS token
  FROM video_comments
), r AS (
  SELECT (token >> 56)::INTEGER AS slice, video_id, ts,
         row_number() OVER (PARTITION BY token >> 56 ORDER BY token, video_id, ts) AS rn
  FROM t
)
SELECT slice, video_id, ts FROM r WHERE rn <= 100
