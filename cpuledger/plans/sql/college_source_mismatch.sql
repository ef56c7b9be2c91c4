WITH cur AS (${current_jobs}),
inside AS (SELECT * FROM cur WHERE start_ts >= TIMESTAMP '${start}' AND end_ts <= TIMESTAMP '${end}'),
pairs AS (SELECT lower(rtrim(j.department)) AS department_key, lower(rtrim(j.college)) AS job_college_key,
                 lower(rtrim(d.college)) AS dept_college_key, j.cpu_hours
          FROM inside j JOIN departments d ON lower(rtrim(j.department)) = lower(rtrim(d.name)))
SELECT department_key, job_college_key, dept_college_key, CAST(count(*) AS BIGINT) AS jobs,
       CAST(sum(cpu_hours) AS DECIMAL(28,4)) AS cpu_hours
FROM pairs WHERE job_college_key IS DISTINCT FROM dept_college_key
GROUP BY 1, 2, 3
