WITH cur AS (${current_jobs}),
inside AS (SELECT * FROM cur WHERE start_ts >= TIMESTAMP '${start}' AND end_ts <= TIMESTAMP '${end}'),
combos AS (SELECT lower(rtrim("partition")) AS k, "partition", sum(cpu_hours) AS h, count(*) AS n
           FROM inside GROUP BY ALL),
ranked AS (
  SELECT *, sum(h) OVER (PARTITION BY k) AS total, sum(n) OVER (PARTITION BY k) AS jobs,
         row_number() OVER (PARTITION BY k ORDER BY coalesce(h, 0) DESC, "partition" NULLS FIRST) AS rn
  FROM combos),
users AS (SELECT lower(rtrim("partition")) AS k, count(DISTINCT lower(rtrim(user_id))) AS users
          FROM inside GROUP BY 1)
SELECT r."partition", CAST(r.jobs AS BIGINT) AS jobs, CAST(u.users AS BIGINT) AS users,
       CAST(round(r.total) AS BIGINT) AS cpu_hours
FROM ranked r JOIN users u ON r.k IS NOT DISTINCT FROM u.k
WHERE r.rn = 1
