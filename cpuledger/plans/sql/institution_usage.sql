WITH cur AS (${current_jobs}),
inside AS (SELECT * FROM cur WHERE start_ts >= TIMESTAMP '${start}' AND end_ts <= TIMESTAMP '${end}'),
combos AS (SELECT lower(rtrim(institution)) AS k, institution, sum(cpu_hours) AS h, count(*) AS n
           FROM inside GROUP BY ALL),
ranked AS (
  SELECT *, sum(h) OVER (PARTITION BY k) AS total, sum(n) OVER (PARTITION BY k) AS jobs,
         row_number() OVER (PARTITION BY k ORDER BY coalesce(h, 0) DESC, institution NULLS FIRST) AS rn
  FROM combos)
SELECT institution, CAST(jobs AS BIGINT) AS jobs, CAST(round(total) AS BIGINT) AS cpu_hours
FROM ranked WHERE rn = 1
