-- Every request with its exactly matching video's title and category.
SELECT p.request_id, p.video_id, v.title, v.category, v.video_id IS NOT NULL AS found
FROM probe_requests p LEFT JOIN videos v ON p.video_id = v.video_id
