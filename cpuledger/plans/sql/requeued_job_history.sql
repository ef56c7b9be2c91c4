WITH d AS (SELECT DISTINCT * FROM job_records),
cur AS (${current_jobs[d]}),
g AS (SELECT job_id, count(*) AS versions, min(mod_ts) AS first_mod_ts, max(mod_ts) AS last_mod_ts,
             sum(coalesce(cpu_hours, 0)) AS all_h FROM d GROUP BY 1)
SELECT g.job_id, CAST(g.versions AS BIGINT) AS versions, g.first_mod_ts, g.last_mod_ts,
       c.state AS final_state,
       CAST(g.all_h - coalesce(c.cpu_hours, 0) AS DECIMAL(28,4)) AS superseded_hours
FROM g JOIN cur c ON g.job_id = c.job_id
WHERE g.versions >= 2
