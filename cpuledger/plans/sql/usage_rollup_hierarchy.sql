WITH cur AS (${current_jobs}),
inside AS (SELECT lower(rtrim(institution)) AS institution_key, lower(rtrim(college)) AS college_key,
                  lower(rtrim(department)) AS department_key, lower(rtrim(account)) AS account_key,
                  cpu_hours FROM cur WHERE start_ts >= TIMESTAMP '${start}' AND end_ts <= TIMESTAMP '${end}')
SELECT CAST(4 - (grouping(institution_key) + grouping(college_key) + grouping(department_key)
                 + grouping(account_key)) AS INTEGER) AS level,
       institution_key, college_key, department_key, account_key,
       CAST(count(*) AS BIGINT) AS jobs, CAST(sum(cpu_hours) AS DECIMAL(28,4)) AS cpu_hours
FROM inside
GROUP BY ROLLUP (institution_key, college_key, department_key, account_key)
