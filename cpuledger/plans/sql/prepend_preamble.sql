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
rep AS (SELECT * FROM ranked WHERE rn = 1)
SELECT CAST(1 AS BIGINT) AS position, '${cluster} college usage' AS line
UNION ALL SELECT 2, 'from ${start} to ${end}'
UNION ALL SELECT 3, ''
UNION ALL SELECT 4, 'COLLEGE_NAME,COLLEGE_DESCRIPTION,COLLEGE_REPORTNAME,CPU_HOURS'
UNION ALL
SELECT 4 + row_number() OVER (ORDER BY k NULLS FIRST, college_name NULLS FIRST),
       concat_ws(',',
         coalesce(replace(replace(replace(replace(college_name, '\', '\\'), chr(0), '\0'), chr(9), '\t'), chr(10), '\n'), 'NULL'),
         coalesce(replace(replace(replace(replace(college_description, '\', '\\'), chr(0), '\0'), chr(9), '\t'), chr(10), '\n'), 'NULL'),
         coalesce(replace(replace(replace(replace(college_report_name, '\', '\\'), chr(0), '\0'), chr(9), '\t'), chr(10), '\n'), 'NULL'),
         coalesce(CAST(CAST(round(total) AS BIGINT) AS VARCHAR), 'NULL'))
FROM rep
