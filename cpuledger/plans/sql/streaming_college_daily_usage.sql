SELECT lower(rtrim(college)) AS college_key, CAST(end_ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS jobs,
       CAST(sum(cpu_hours) AS DECIMAL(28,4)) AS cpu_hours
FROM (${current_jobs}) AS cur
GROUP BY 1, 2
