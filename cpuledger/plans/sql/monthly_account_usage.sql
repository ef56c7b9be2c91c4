WITH cur AS (${current_jobs}),
months AS (
  SELECT CAST(m AS TIMESTAMP) AS m0, CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AS m1
  FROM generate_series(DATE '${first_month}', DATE '${last_month}', INTERVAL 1 MONTH) AS g(m)),
inside AS (SELECT c.*, CAST(m.m0 AS DATE) AS month FROM cur c JOIN months m
           ON c.start_ts >= m.m0 AND c.end_ts <= m.m1),
joined AS (SELECT lower(rtrim(a.name)) AS k, a.name, j.month, j.cpu_hours
           FROM inside j JOIN accounts a ON lower(rtrim(j.account)) = lower(rtrim(a.name))),
combos AS (SELECT k, month, name, sum(cpu_hours) AS h FROM joined GROUP BY ALL),
ranked AS (
  SELECT *, sum(h) OVER (PARTITION BY k, month) AS total,
         row_number() OVER (PARTITION BY k, month ORDER BY coalesce(h, 0) DESC, name NULLS FIRST) AS rn
  FROM combos)
SELECT name AS account, month, CAST(round(total) AS BIGINT) AS cpu_hours FROM ranked WHERE rn = 1
