-- Distinct comment rows in token slice 3 of 16 (token = first 15 hex digits of md5(video_id)).
WITH t AS (
  SELECT DISTINCT video_id, ts, comments, ('0x' || substr(md5(video_id), 1, 15))::BIGINT AS token
  FROM video_comments
)
SELECT * FROM t WHERE token >= 3 * (1::BIGINT << 56) AND token < 4 * (1::BIGINT << 56)
