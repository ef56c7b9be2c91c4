WITH cur AS (${current_jobs}),
j AS (
  SELECT lower(rtrim(user_id)) AS user_key, CAST(cpus_req AS DOUBLE) AS c,
         (epoch_us(end_ts) - epoch_us(start_ts)) / 1000000.0 AS used_s,
         CASE
           WHEN regexp_full_match(time_limit, '[0-9]+-[0-9]+:[0-9]+:[0-9]+') THEN
             CAST(regexp_extract(time_limit, '^([0-9]+)-', 1) AS BIGINT) * 86400
             + CAST(regexp_extract(time_limit, '-([0-9]+):', 1) AS BIGINT) * 3600
             + CAST(regexp_extract(time_limit, ':([0-9]+):', 1) AS BIGINT) * 60
             + CAST(regexp_extract(time_limit, ':([0-9]+)$$', 1) AS BIGINT)
           WHEN regexp_full_match(time_limit, '[0-9]+:[0-9]+:[0-9]+') THEN
             CAST(split_part(time_limit, ':', 1) AS BIGINT) * 3600
             + CAST(split_part(time_limit, ':', 2) AS BIGINT) * 60 + CAST(split_part(time_limit, ':', 3) AS BIGINT)
           WHEN regexp_full_match(time_limit, '[0-9]+:[0-9]+') THEN
             CAST(split_part(time_limit, ':', 1) AS BIGINT) * 60 + CAST(split_part(time_limit, ':', 2) AS BIGINT)
           WHEN regexp_full_match(time_limit, '[0-9]+') THEN CAST(time_limit AS BIGINT) * 60
         END AS limit_s
  FROM cur
  WHERE state = 'COMPLETED' AND user_id IS NOT NULL AND cpus_req IS NOT NULL
    AND start_ts IS NOT NULL AND end_ts IS NOT NULL AND end_ts >= start_ts
    AND start_ts <> TIMESTAMP '1970-01-01 00:00:00')
SELECT user_key, CAST(count(*) AS BIGINT) AS jobs, sum(limit_s * c) / 3600.0 AS requested_cpu_hours,
       sum(used_s * c) / 3600.0 AS used_cpu_hours,
       CASE WHEN sum(limit_s * c) = 0 THEN NULL ELSE sum(used_s * c) / sum(limit_s * c) END AS used_share
FROM j WHERE limit_s IS NOT NULL
GROUP BY 1
