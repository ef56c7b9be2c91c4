SELECT j.job_id, j.college AS job_college, c.name AS college_name,
       c.description AS college_description, c.report_name AS college_report_name, j.cpu_hours
FROM job_records j JOIN colleges c ON lower(rtrim(j.college)) = lower(rtrim(c.name))
