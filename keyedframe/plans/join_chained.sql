-- Request -> video -> channel.
SELECT p.request_id, p.video_id, v.channel_id, v.title, c.handle, c.tier
FROM probe_requests p
JOIN videos v ON p.video_id = v.video_id
JOIN channels c ON v.channel_id = c.channel_id
