-- Key columns first in key order, then the other selected columns.
SELECT DISTINCT video_id, ts, comments, likes FROM video_comments
