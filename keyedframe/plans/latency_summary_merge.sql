-- Per (cluster, round): merged latency summary with pooled sample deviation.
WITH s AS (
  SELECT cluster, make_timestamptz((epoch_us(collected_at) - epoch_us(collected_at) % 300000000)) AS round_start,
         request_timer AS t, request_timer IS NOT NULL AND request_timer.count > 0 AS ok
  FROM metric_snapshots
), m AS (
  SELECT cluster, round_start, sum(CASE WHEN ok THEN t.count * t.mean END) / sum(CASE WHEN ok THEN t.count END) AS mm
  FROM s GROUP BY cluster, round_start
)
SELECT s.cluster, s.round_start,
  coalesce(sum(CASE WHEN ok THEN t.count END), 0)::BIGINT AS n,
  sum(CASE WHEN ok THEN t.count * t.mean END) / sum(CASE WHEN ok THEN t.count END) AS mean,
  CASE WHEN coalesce(sum(CASE WHEN ok THEN t.count END), 0) > 1 THEN
    sqrt(sum(CASE WHEN ok THEN (t.count - 1) * t.stddev * t.stddev + t.count * (t.mean - m.mm) * (t.mean - m.mm) END)
         / (sum(CASE WHEN ok THEN t.count END) - 1)) END AS stddev,
  min(CASE WHEN ok THEN t.min END) AS min, max(CASE WHEN ok THEN t.max END) AS max,
  max(CASE WHEN ok THEN t.p75 END) AS p75, max(CASE WHEN ok THEN t.p95 END) AS p95, max(CASE WHEN ok THEN t.p98 END) AS p98,
  max(CASE WHEN ok THEN t.p99 END) AS p99, max(CASE WHEN ok THEN t.p999 END) AS p999
FROM s JOIN m USING (cluster, round_start)
GROUP BY s.cluster, s.round_start
