WITH cur AS (${current_jobs}),
inside AS (SELECT * FROM cur WHERE start_ts >= TIMESTAMP '${start}' AND end_ts <= TIMESTAMP '${end}'),
flagged AS (SELECT lower(rtrim(name)) AS k, min(name) AS account
            FROM accounts WHERE name IS NOT NULL GROUP BY 1
            HAVING bool_and(coalesce(active = '0' OR deleted = '1', false))),
jobs AS (SELECT lower(rtrim(account)) AS k, count(*) AS jobs, sum(cpu_hours) AS h FROM inside GROUP BY 1)
SELECT f.account, CAST(j.jobs AS BIGINT) AS jobs, CAST(round(j.h) AS BIGINT) AS cpu_hours
FROM jobs j JOIN flagged f ON j.k = f.k
