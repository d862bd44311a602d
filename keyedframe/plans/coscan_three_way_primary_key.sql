-- Three tables aligned on their whole key.
WITH c AS (SELECT DISTINCT video_id, ts, {'comments': comments, 'likes': likes} AS c FROM video_comments),
v AS (SELECT DISTINCT video_id, ts, {'views': views, 'device': device} AS v FROM video_views),
s AS (SELECT DISTINCT video_id, ts, {'comments': comments, 'likes': likes} AS s FROM standby_comments)
SELECT video_id, ts, c, v, s FROM c FULL JOIN v USING (video_id, ts) FULL JOIN s USING (video_id, ts)
