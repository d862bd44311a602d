-- Daily per-cluster snapshots, requests, errors, weighted mean latency and worst p99.
SELECT cluster, CAST(collected_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS snapshots,
  coalesce(sum(request_timer.count), 0)::BIGINT AS requests,
  sum(coalesce(connection_errors, 0) + coalesce(write_timeouts, 0) + coalesce(read_timeouts, 0) + coalesce(unavailables, 0)
      + coalesce(other_errors, 0) + coalesce(retries, 0) + coalesce(ignores, 0))::BIGINT AS errors,
  sum(CASE WHEN request_timer.count > 0 THEN request_timer.count * request_timer.mean END)
    / nullif(sum(CASE WHEN request_timer.count > 0 THEN request_timer.count END), 0) AS mean_ms,
  max(CASE WHEN request_timer.count > 0 THEN request_timer.p99 END) AS worst_p99_ms
FROM metric_snapshots GROUP BY cluster, day
