-- Second target: view rows with a device, keyed (device; ts, video_id).
SELECT device, ts, video_id, views FROM video_views WHERE device IS NOT NULL
