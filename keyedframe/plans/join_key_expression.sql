-- Requests joined to videos on their id with surrounding white space removed.
WITH p AS (SELECT request_id, regexp_replace(video_id, '^\s+|\s+$', '', 'g') AS probe_key FROM probe_requests)
SELECT p.request_id, p.probe_key, v.channel_id, v.title FROM p JOIN videos v ON v.video_id = p.probe_key
