-- Partitions, distinct rows and widest partition per token slice (16 slices, empty ones kept).
WITH w AS (
  SELECT video_id, count(*) AS rows FROM (SELECT DISTINCT video_id, ts FROM video_comments) GROUP BY video_id
), s AS (
  SELECT (('0x' || substr(md5(video_id), 1, 15))::BIGINT >> 56)::INTEGER AS slice, count(*) AS partitions,
         sum(rows) AS rows, max(rows) AS max_partition_rows
  FROM w GROUP BY slice
)
SELECT r.slice::INTEGER AS slice, coalesce(s.partitions, 0)::BIGINT AS partitions, coalesce(s.rows, 0)::BIGINT AS rows,
       coalesce(s.max_partition_rows, 0)::BIGINT AS max_partition_rows
FROM range(16) r(slice) LEFT JOIN s ON s.slice = r.slice
