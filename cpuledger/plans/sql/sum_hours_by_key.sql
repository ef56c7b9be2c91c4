SELECT lower(rtrim(account)) AS key_value, CAST(sum(cpu_hours) AS DECIMAL(28,4)) AS cpu_hours
FROM job_records GROUP BY 1
