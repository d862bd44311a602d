-- Per-video summary of the ordered distinct series.
WITH d AS (SELECT DISTINCT video_id, ts, comments FROM video_comments),
g AS (
  SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY video_id ORDER BY ts)) AS gap_us FROM d
)
SELECT video_id,
       count(*)::BIGINT AS n_rows,
       min(ts) AS first_ts,
       max(ts) AS last_ts,
       arg_min_null(comments, ts) AS first_comments,
       arg_max_null(comments, ts) AS last_comments,
       max(comments) AS max_comments,
       coalesce(max(gap_us) / 1e6, 0.0)::DOUBLE AS max_gap_s
FROM g GROUP BY video_id
