WITH cur AS (${current_jobs}),
years AS (SELECT CAST(y AS INTEGER) AS fiscal_year,
                 make_timestamp(CAST(y AS BIGINT), 7, 1, 0, 0, 0) AS y0,
                 make_timestamp(CAST(y AS BIGINT) + 1, 7, 1, 0, 0, 0) AS y1
          FROM range(${first_year}, ${last_year} + 1) AS g(y)),
inside AS (SELECT c.*, y.fiscal_year FROM cur c JOIN years y ON c.start_ts >= y.y0 AND c.end_ts <= y.y1),
joined AS (
  SELECT j.fiscal_year, lower(rtrim(c.name)) AS k, c.name AS college_name,
         c.description AS college_description, c.report_name AS college_report_name, j.cpu_hours
  FROM inside j JOIN colleges c ON lower(rtrim(j.college)) = lower(rtrim(c.name))),
combos AS (SELECT fiscal_year, k, college_name, college_description, college_report_name,
                  sum(cpu_hours) AS h FROM joined GROUP BY ALL),
ranked AS (
  SELECT *, sum(h) OVER (PARTITION BY fiscal_year, k) AS total,
         row_number() OVER (PARTITION BY fiscal_year, k ORDER BY coalesce(h, 0) DESC,
           college_name NULLS FIRST, college_description NULLS FIRST, college_report_name NULLS FIRST) AS rn
  FROM combos)
SELECT fiscal_year, college_name, college_description, college_report_name,
       CAST(round(total) AS BIGINT) AS cpu_hours
FROM ranked WHERE rn = 1
