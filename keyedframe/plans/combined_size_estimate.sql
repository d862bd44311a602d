-- Per keyspace: summed table estimates, densities from the sums.
WITH r AS (
  SELECT keyspace_name, table_name, range_start::BIGINT::HUGEINT AS s, range_end::BIGINT::HUGEINT AS e,
         partitions_count::HUGEINT AS pc, mean_partition_size::HUGEINT * partitions_count::HUGEINT AS b
  FROM range_estimates
), t AS (
  SELECT keyspace_name, table_name, count(*) AS ranges,
         coalesce(sum(CASE WHEN s <= e THEN e - s END), 0) AS width,
         sum(CASE WHEN s <= e THEN b END) AS bytes_used, sum(CASE WHEN s <= e THEN pc END) AS parts_used,
         sum(b) AS bytes_all, sum(pc) AS parts_all
  FROM r GROUP BY keyspace_name, table_name
), est AS (
  SELECT keyspace_name,
       (CASE WHEN ranges = 1 THEN bytes_all // 1048576
             WHEN width > 0 THEN (bytes_used * 17592186044416) // width ELSE 0 END)::BIGINT AS size_mb,
       (CASE WHEN ranges = 1 THEN parts_all
             WHEN width > 0 THEN (parts_used * 18446744073709551616::HUGEINT) // width ELSE 0 END)::BIGINT AS partitions
  FROM t
)
SELECT keyspace_name, count(*)::BIGINT AS tables, sum(size_mb)::BIGINT AS size_mb, sum(partitions)::BIGINT AS partitions,
       sum(size_mb) / 18446744073709551616.0 AS mb_per_token, sum(partitions) / 18446744073709551616.0 AS partitions_per_token
FROM est GROUP BY keyspace_name
