WITH early_records AS (SELECT * FROM job_records WHERE mod_ts <= TIMESTAMP '${as_of}'),
a_cur AS (${current_jobs[early_records]}),
f_cur AS (${current_jobs}),
a AS (SELECT lower(rtrim(college)) AS k, count(*) AS jobs, sum(cpu_hours) AS h FROM a_cur
      WHERE start_ts >= TIMESTAMP '${start}' AND end_ts <= TIMESTAMP '${end}' GROUP BY 1),
f AS (SELECT lower(rtrim(college)) AS k, count(*) AS jobs, sum(cpu_hours) AS h FROM f_cur
      WHERE start_ts >= TIMESTAMP '${start}' AND end_ts <= TIMESTAMP '${end}' GROUP BY 1)
SELECT coalesce(a.k, f.k) AS college_key, CAST(coalesce(a.jobs, 0) AS BIGINT) AS jobs_as_of,
       CAST(coalesce(f.jobs, 0) AS BIGINT) AS jobs_final, CAST(a.h AS DECIMAL(28,4)) AS hours_as_of,
       CAST(f.h AS DECIMAL(28,4)) AS hours_final,
       CAST(coalesce(f.h, 0) - coalesce(a.h, 0) AS DECIMAL(29,4)) AS restated
FROM a FULL OUTER JOIN f ON a.k IS NOT DISTINCT FROM f.k
