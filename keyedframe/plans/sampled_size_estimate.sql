-- Counts from token slice 0 of 16, scaled by 16.
WITH s AS (
  SELECT DISTINCT video_id, ts FROM video_comments WHERE ('0x' || substr(md5(video_id), 1, 15))::BIGINT < (1::BIGINT << 56)
), t AS (SELECT count(*)::BIGINT AS r, count(DISTINCT video_id)::BIGINT AS p FROM s)
SELECT r AS sampled_rows, p AS sampled_partitions, 16 * r AS est_rows, 16 * p AS est_partitions,
       CASE WHEN p > 0 THEN r / p END AS mean_rows_per_partition
FROM t
