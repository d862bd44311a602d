-- Every row with each reported range that holds its token.
WITH base AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, ts) AS rn FROM video_comments) WHERE rn = 1
), hashed AS (
  SELECT video_id, ts, comments, CAST('0x' || substr(md5(video_id), 1, 16) AS UBIGINT) AS u FROM base
), placed AS (
  SELECT video_id, ts, comments,
    CAST(CASE WHEN u >= 9223372036854775808 THEN CAST(u AS HUGEINT) - 18446744073709551616 ELSE u END AS BIGINT) AS token
  FROM hashed
), ranges AS (
  SELECT DISTINCT range_start, range_end, CAST(range_start AS BIGINT) AS lo, CAST(range_end AS BIGINT) AS hi
  FROM range_estimates WHERE keyspace_name = 'media' AND table_name = 'video_comments'
)
SELECT video_id, ts, comments, token, range_start, range_end FROM placed JOIN ranges
  ON CASE WHEN lo < hi THEN token > lo AND token <= hi WHEN lo > hi THEN token > lo OR token <= hi ELSE true END
