WITH cur AS (${current_jobs}),
inside AS (SELECT * FROM cur WHERE start_ts >= TIMESTAMP '${start}' AND end_ts <= TIMESTAMP '${end}'),
combos AS (SELECT lower(rtrim(account)) AS account_key, department, department_report_name, college,
                  institution, count(*) AS jobs, sum(coalesce(cpu_hours, 0)) AS h
           FROM inside GROUP BY ALL),
g AS (SELECT account_key, count(*) AS combinations, sum(jobs) AS jobs, max(h) AS top, sum(h) AS total
      FROM combos GROUP BY 1)
SELECT account_key, CAST(combinations AS BIGINT) AS combinations, CAST(jobs AS BIGINT) AS jobs,
       CASE WHEN total = 0 THEN NULL ELSE CAST(top AS DOUBLE) / CAST(total AS DOUBLE) END AS top_share
FROM g WHERE combinations > 1
