WITH cur AS (${current_jobs}),
codes AS (SELECT *, regexp_full_match(exit_code, '[0-9]+:[0-9]+') AS whole FROM cur)
SELECT lower(rtrim("partition")) AS partition_key,
       CASE WHEN whole THEN TRY_CAST(split_part(exit_code, ':', 1) AS BIGINT) END AS exit_status,
       CASE WHEN whole THEN TRY_CAST(split_part(exit_code, ':', 2) AS BIGINT) END AS signal,
       count(*) AS jobs, sum(cpu_hours) AS cpu_hours
FROM codes
GROUP BY 1, 2, 3
