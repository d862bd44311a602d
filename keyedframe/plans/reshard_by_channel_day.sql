-- Distinct comment rows of videos with a channel, keyed (channel_id, UTC day; video_id, ts).
SELECT v.channel_id, CAST(c.ts AT TIME ZONE 'UTC' AS DATE) AS day, c.video_id, c.ts, c.comments
FROM (SELECT DISTINCT video_id, ts, comments FROM video_comments) c
JOIN videos v ON v.video_id = c.video_id
WHERE v.channel_id IS NOT NULL
