WITH cur AS (${current_jobs}),
p AS (
  SELECT lower(rtrim("partition")) AS partition_key, cpus_req,
         CASE WHEN regexp_full_match(memory, '([0-9]+(\.[0-9]+)?)([KMGTkmgt]?)([nc]?)')
                   AND nodes_alloc > 0 AND cpus_req > 0
              THEN CAST(regexp_extract(memory, '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE)
                   * CASE upper(regexp_extract(memory, '([KMGTkmgt]?)([nc]?)$$', 1))
                       WHEN 'K' THEN 1.0 / 1024 WHEN 'G' THEN 1024.0 WHEN 'T' THEN 1048576.0 ELSE 1.0 END
                   * CASE WHEN regexp_extract(memory, '([nc]?)$$', 1) = 'c' THEN cpus_req ELSE nodes_alloc END
         END AS mb
  FROM cur)
SELECT partition_key, CAST(count(*) AS BIGINT) AS jobs, CAST(count(mb) AS BIGINT) AS parsed_jobs,
       avg(mb / cpus_req) AS mean_mb_per_cpu, max(mb) AS max_total_mb
FROM p GROUP BY 1
