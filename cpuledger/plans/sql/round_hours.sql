SELECT job_id, cpu_hours, CAST(round(cpu_hours) AS BIGINT) AS hours_rounded FROM job_records
