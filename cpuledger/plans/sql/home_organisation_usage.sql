WITH j AS (SELECT *, lower(rtrim(user_id, ' ')) AS user_key, lower(rtrim(department, ' ')) AS charged
           FROM (${current_jobs}) WHERE start_ts >= TIMESTAMP '${start}' AND end_ts <= TIMESTAMP '${end}'),
held AS (
  SELECT j.job_id, lower(rtrim(a.department, ' ')) AS home,
         row_number() OVER (PARTITION BY j.job_id ORDER BY a.since DESC, lower(rtrim(a.department, ' ')) NULLS LAST) AS n
  FROM j JOIN affiliations a ON lower(rtrim(a.login, ' ')) = j.user_key AND a.since <= CAST(j.submit_ts AS DATE))
SELECT user_key, home AS home_department_key, count(*) AS jobs,
       CAST(round(sum(cpu_hours), 0) AS BIGINT) AS cpu_hours,
       CAST(round(sum(cpu_hours) FILTER (WHERE charged <> home), 0) AS BIGINT) AS away_cpu_hours
FROM j LEFT JOIN (SELECT * FROM held WHERE n = 1) h USING (job_id)
GROUP BY 1, 2
