WITH cur AS (${current_jobs}),
inside AS (SELECT * FROM cur WHERE start_ts >= TIMESTAMP '${start}' AND end_ts <= TIMESTAMP '${end}'),
joined AS (
  SELECT lower(rtrim(a.name)) AS k, a.name AS account, a.owner, j.department,
         j.department_report_name, j.college, j.institution, j.cpu_hours
  FROM inside j JOIN accounts a ON lower(rtrim(j.account)) = lower(rtrim(a.name))),
combos AS (SELECT k, account, owner, department, department_report_name, college, institution,
                  sum(cpu_hours) AS h FROM joined GROUP BY ALL),
ranked AS (
  SELECT *, sum(h) OVER (PARTITION BY k) AS total,
         row_number() OVER (PARTITION BY k ORDER BY coalesce(h, 0) DESC, account NULLS FIRST,
           owner NULLS FIRST, department NULLS FIRST, department_report_name NULLS FIRST,
           college NULLS FIRST, institution NULLS FIRST) AS rn
  FROM combos),
acc AS (SELECT * FROM ranked WHERE rn = 1),
top AS (SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, k NULLS FIRST, account NULLS FIRST) AS INTEGER) AS rank,
               account, owner, CAST(round(total) AS BIGINT) AS cpu_hours FROM acc)
SELECT * FROM top WHERE rank <= ${top_accounts}
