-- Requests with the (title, category) of their video or null.
SELECT p.request_id, CASE WHEN v.video_id IS NOT NULL THEN struct_pack(title := v.title, category := v.category) END AS video
FROM probe_requests p LEFT JOIN videos v ON p.video_id = v.video_id
