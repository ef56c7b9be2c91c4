WITH cur AS (${current_jobs}),
w AS (SELECT lower(rtrim("partition")) AS partition_key,
             (epoch_us(start_ts) - epoch_us(eligible_ts)) // 1000000 AS wait_s
      FROM cur WHERE start_ts >= TIMESTAMP '${start}' AND end_ts <= TIMESTAMP '${end}' AND eligible_ts IS NOT NULL
        AND start_ts <> TIMESTAMP '1970-01-01 00:00:00'),
r AS (SELECT *, row_number() OVER (PARTITION BY partition_key ORDER BY wait_s) AS rn,
             count(*) OVER (PARTITION BY partition_key) AS n FROM w)
SELECT partition_key, CAST(max(n) AS BIGINT) AS jobs, avg(wait_s) AS mean_wait_s,
       CAST(min(CASE WHEN rn >= ceil(0.5 * n) THEN wait_s END) AS BIGINT) AS p50_wait_s,
       CAST(min(CASE WHEN rn >= ceil(0.9 * n) THEN wait_s END) AS BIGINT) AS p90_wait_s,
       CAST(max(wait_s) AS BIGINT) AS max_wait_s
FROM r GROUP BY 1
