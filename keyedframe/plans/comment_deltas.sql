-- Change in comments since the previous distinct snapshot of the same video.
WITH d AS (SELECT DISTINCT video_id, ts, comments FROM video_comments)
SELECT video_id, ts,
       lag(ts) OVER w AS prev_ts,
       comments::BIGINT - (lag(comments) OVER w)::BIGINT AS delta
FROM d WINDOW w AS (PARTITION BY video_id ORDER BY ts)
