-- Distinct stored rows, all and with comments >= 100.
SELECT count(*)::BIGINT AS n_all, count(*) FILTER (WHERE comments >= 100)::BIGINT AS n_busy
FROM (SELECT DISTINCT video_id, ts, comments FROM video_comments)
