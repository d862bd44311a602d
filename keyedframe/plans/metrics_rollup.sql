-- Per (cluster, 5-minute round): counter, error and gauge sums.
WITH s AS (
  SELECT *, make_timestamptz((epoch_us(collected_at) - epoch_us(collected_at) % 300000000)) AS round_start
  FROM metric_snapshots
)
SELECT cluster, round_start, count(*)::BIGINT AS workers,
  coalesce(sum(connection_errors), 0)::BIGINT AS connection_errors, coalesce(sum(write_timeouts), 0)::BIGINT AS write_timeouts,
  coalesce(sum(read_timeouts), 0)::BIGINT AS read_timeouts, coalesce(sum(unavailables), 0)::BIGINT AS unavailables,
  coalesce(sum(other_errors), 0)::BIGINT AS other_errors, coalesce(sum(retries), 0)::BIGINT AS retries,
  coalesce(sum(ignores), 0)::BIGINT AS ignores,
  sum(coalesce(connection_errors, 0) + coalesce(write_timeouts, 0) + coalesce(read_timeouts, 0) + coalesce(unavailables, 0)
      + coalesce(other_errors, 0) + coalesce(retries, 0) + coalesce(ignores, 0))::BIGINT AS errors,
  coalesce(sum(known_hosts), 0)::BIGINT AS known_hosts, coalesce(sum(connected_to), 0)::BIGINT AS connected_to,
  coalesce(sum(open_connections), 0)::BIGINT AS open_connections
FROM s GROUP BY cluster, round_start
