-- Each request with the first three distinct comment rows of its video.
WITH d AS (SELECT DISTINCT video_id, ts, comments FROM video_comments),
f AS (
  SELECT video_id, list(struct_pack(ts := ts, comments := comments) ORDER BY ts) AS rows
  FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY ts) AS rn FROM d) WHERE rn <= 3
  GROUP BY video_id
)
SELECT p.request_id, p.video_id, f.rows FROM probe_requests p JOIN f ON p.video_id = f.video_id
