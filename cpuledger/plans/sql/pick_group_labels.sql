WITH combos AS (
  SELECT lower(rtrim(account)) AS account_key, department, department_report_name, college,
         institution, sum(coalesce(cpu_hours, 0)) AS h
  FROM job_records GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_key ORDER BY h DESC, department NULLS FIRST,
    department_report_name NULLS FIRST, college NULLS FIRST, institution NULLS FIRST) AS rn
  FROM combos)
SELECT account_key, department, department_report_name, college, institution FROM ranked WHERE rn = 1
