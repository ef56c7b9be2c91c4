WITH cur AS (${current_jobs}),
inside AS (SELECT lower(rtrim(account)) AS k, cpu_hours FROM cur
           WHERE start_ts >= TIMESTAMP '${start}' AND end_ts <= TIMESTAMP '${end}'),
owned AS (SELECT DISTINCT lower(rtrim(user_id)) AS owner_key, lower(rtrim(name)) AS k
          FROM accounts WHERE user_id IS NOT NULL),
names AS (SELECT lower(rtrim(user_id)) AS owner_key, min(owner) AS owner FROM accounts GROUP BY 1),
emails AS (SELECT lower(rtrim(name)) AS owner_key, min(email) AS email FROM people GROUP BY 1)
SELECT owner_key, any_value(n.owner) AS owner, any_value(e.email) AS email, count(DISTINCT k) AS accounts,
       count(*) AS jobs, CAST(round(sum(cpu_hours)) AS BIGINT) AS cpu_hours
FROM inside JOIN owned USING (k) JOIN names n USING (owner_key) LEFT JOIN emails e USING (owner_key)
GROUP BY owner_key
