-- Video row, exact comment row (timed probe) or span size (whole-partition probe).
WITH c AS (SELECT DISTINCT video_id, ts, comments, likes FROM video_comments),
s AS (SELECT video_id, count(*)::BIGINT AS n FROM (SELECT DISTINCT video_id, ts FROM video_comments) GROUP BY video_id)
SELECT p.request_id, p.video_id, p.ts, v.title, v.category, c.comments, c.likes,
       CASE WHEN p.ts IS NULL THEN coalesce(s.n, 0) END AS span_rows,
       CASE WHEN p.ts IS NOT NULL THEN c.video_id IS NOT NULL ELSE coalesce(s.n, 0) > 0 END AS found
FROM probe_requests p
LEFT JOIN videos v ON p.video_id = v.video_id
LEFT JOIN c ON p.video_id = c.video_id AND p.ts = c.ts
LEFT JOIN s ON p.ts IS NULL AND p.video_id = s.video_id
