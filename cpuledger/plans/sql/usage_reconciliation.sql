WITH cur AS (${current_jobs}),
inside AS (SELECT * FROM cur WHERE start_ts >= TIMESTAMP '${start}' AND end_ts <= TIMESTAMP '${end}'),
crossing AS (SELECT * FROM cur WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
               AND start_ts < TIMESTAMP '${end}' AND end_ts > TIMESTAMP '${start}'
               AND NOT (start_ts >= TIMESTAMP '${start}' AND end_ts <= TIMESTAMP '${end}')),
ak AS (SELECT lower(rtrim(name)) AS k, count(*) AS n FROM accounts WHERE name IS NOT NULL GROUP BY 1),
ck AS (SELECT lower(rtrim(name)) AS k, count(*) AS n FROM colleges WHERE name IS NOT NULL GROUP BY 1),
dk AS (SELECT lower(rtrim(name)) AS k, count(*) AS n FROM departments WHERE name IS NOT NULL GROUP BY 1),
m AS (
  SELECT 'inside' AS measure, count(*) AS jobs, coalesce(sum(cpu_hours), 0) AS h FROM inside
  UNION ALL SELECT 'crossing', count(*), coalesce(sum(cpu_hours), 0) FROM crossing
  UNION ALL SELECT 'account_matched', count(*), coalesce(sum(cpu_hours * k.n), 0)
    FROM inside j JOIN ak k ON lower(rtrim(j.account)) = k.k
  UNION ALL SELECT 'account_unmatched', count(*), coalesce(sum(cpu_hours), 0)
    FROM inside j WHERE NOT EXISTS (SELECT 1 FROM ak k WHERE lower(rtrim(j.account)) = k.k)
  UNION ALL SELECT 'college_matched', count(*), coalesce(sum(cpu_hours * k.n), 0)
    FROM inside j JOIN ck k ON lower(rtrim(j.college)) = k.k
  UNION ALL SELECT 'college_unmatched', count(*), coalesce(sum(cpu_hours), 0)
    FROM inside j WHERE NOT EXISTS (SELECT 1 FROM ck k WHERE lower(rtrim(j.college)) = k.k)
  UNION ALL SELECT 'department_matched', count(*), coalesce(sum(cpu_hours * k.n), 0)
    FROM inside j JOIN dk k ON lower(rtrim(j.department)) = k.k
  UNION ALL SELECT 'department_unmatched', count(*), coalesce(sum(cpu_hours), 0)
    FROM inside j WHERE NOT EXISTS (SELECT 1 FROM dk k WHERE lower(rtrim(j.department)) = k.k))
SELECT measure, CAST(jobs AS BIGINT) AS jobs, CAST(h AS DECIMAL(38,4)) AS cpu_hours FROM m
