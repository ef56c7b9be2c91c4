WITH cur AS (${current_jobs}),
inside AS (SELECT * FROM cur WHERE start_ts >= TIMESTAMP '${start}' AND end_ts <= TIMESTAMP '${end}'),
joined AS (
  SELECT lower(rtrim(c.name)) AS k, c.name AS college_name, c.description AS college_description,
         c.report_name AS college_report_name, j.cpu_hours
  FROM inside j JOIN colleges c ON lower(rtrim(j.college)) = lower(rtrim(c.name))),
combos AS (SELECT k, college_name, college_description, college_report_name, sum(cpu_hours) AS h
           FROM joined GROUP BY ALL),
ranked AS (
  SELECT *, sum(h) OVER (PARTITION BY k) AS total,
         row_number() OVER (PARTITION BY k ORDER BY coalesce(h, 0) DESC, college_name NULLS FIRST,
           college_description NULLS FIRST, college_report_name NULLS FIRST) AS rn
  FROM combos),
rows_ AS (SELECT * FROM ranked WHERE rn = 1),
grand AS (SELECT sum(total) AS g FROM rows_)
SELECT college_name, CAST(round(total) AS BIGINT) AS cpu_hours,
       CASE WHEN total IS NULL OR g IS NULL OR g = 0 THEN NULL
            ELSE CAST(total AS DOUBLE) / CAST(g AS DOUBLE) END AS share
FROM rows_, grand
