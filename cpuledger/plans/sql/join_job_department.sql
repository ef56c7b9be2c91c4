SELECT j.job_id, j.department AS job_department, d.name AS dept_name,
       d.description AS dept_description, d.report_name AS dept_report_name,
       d.college AS dept_college, j.college AS job_college, j.cpu_hours
FROM job_records j JOIN departments d ON lower(rtrim(j.department)) = lower(rtrim(d.name))
