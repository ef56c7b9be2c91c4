SELECT lower(rtrim(college)) AS key_value, lower(rtrim("partition")) AS partition_key,
       CAST(sum(cpu_hours) AS DECIMAL(28,4)) AS cpu_hours
FROM job_records GROUP BY 1, 2
