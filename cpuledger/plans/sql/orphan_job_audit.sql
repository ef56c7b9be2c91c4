WITH cur AS (${current_jobs}),
inside AS (SELECT * FROM cur WHERE start_ts >= TIMESTAMP '${start}' AND end_ts <= TIMESTAMP '${end}'),
o AS (
  SELECT 'account' AS dimension, lower(rtrim(account)) AS key_value, cpu_hours FROM inside j
  WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE lower(rtrim(a.name)) = lower(rtrim(j.account)))
  UNION ALL
  SELECT 'college', lower(rtrim(college)), cpu_hours FROM inside j
  WHERE NOT EXISTS (SELECT 1 FROM colleges c WHERE lower(rtrim(c.name)) = lower(rtrim(j.college)))
  UNION ALL
  SELECT 'department', lower(rtrim(department)), cpu_hours FROM inside j
  WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE lower(rtrim(d.name)) = lower(rtrim(j.department))))
SELECT dimension, key_value, CAST(count(*) AS BIGINT) AS jobs, CAST(sum(cpu_hours) AS DECIMAL(28,4)) AS cpu_hours
FROM o GROUP BY 1, 2
