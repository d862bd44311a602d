-- The 20 videos with the most distinct rows, ties by video_id.
WITH w AS (
  SELECT video_id, count(*)::BIGINT AS rows FROM (SELECT DISTINCT video_id, ts FROM video_comments) GROUP BY video_id
), r AS (
  SELECT row_number() OVER (ORDER BY rows DESC, video_id)::INTEGER AS rank, video_id, rows,
         rows / (SELECT sum(rows) FROM w)::DOUBLE AS share
  FROM w
)
SELECT * FROM r WHERE rank <= 20
