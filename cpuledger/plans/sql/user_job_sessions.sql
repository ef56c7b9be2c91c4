WITH cur AS (${current_jobs}),
j AS (SELECT lower(rtrim(user_id)) AS user_key, submit_ts, cpu_hours FROM cur
      WHERE user_id IS NOT NULL AND submit_ts IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(submit_ts) OVER w IS NULL
                       OR submit_ts > lag(submit_ts) OVER w + INTERVAL (${gap_minutes}) MINUTE THEN 1 ELSE 0 END AS new_
      FROM j WINDOW w AS (PARTITION BY user_key ORDER BY submit_ts)),
s AS (SELECT *, sum(new_) OVER (PARTITION BY user_key ORDER BY submit_ts, new_ DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT user_key, min(submit_ts) AS session_start, max(submit_ts) AS session_end,
       CAST(count(*) AS BIGINT) AS jobs, CAST(sum(cpu_hours) AS DECIMAL(28,4)) AS cpu_hours
FROM s GROUP BY user_key, sid
