WITH j AS (${current_jobs}),
owners AS (
  SELECT * FROM (SELECT lower(rtrim(name, ' ')) AS k, user_id, owner,
                        row_number() OVER (PARTITION BY lower(rtrim(name, ' ')) ORDER BY user_id NULLS LAST, owner NULLS LAST) AS n
                 FROM accounts) WHERE n = 1),
emails AS (SELECT lower(rtrim(name, ' ')) AS k, min(email) AS email FROM people GROUP BY 1),
depts AS (SELECT lower(rtrim(name, ' ')) AS k, min(description) AS description FROM departments GROUP BY 1),
colls AS (SELECT lower(rtrim(name, ' ')) AS k, min(description) AS description FROM colleges GROUP BY 1)
SELECT j.job_id, j.user_id, u.email AS user_email, j.account, o.owner AS account_owner, o.user_id AS owner_login,
       e.email AS owner_email, j.partition, j.department, d.description AS department_description, j.college,
       c.description AS college_description, j.institution, j.state, j.start_ts, j.end_ts, j.cpu_hours
FROM j LEFT JOIN emails u ON u.k = lower(rtrim(j.user_id, ' '))
LEFT JOIN owners o ON o.k = lower(rtrim(j.account, ' '))
LEFT JOIN emails e ON e.k = lower(rtrim(o.user_id, ' '))
LEFT JOIN depts d ON d.k = lower(rtrim(j.department, ' '))
LEFT JOIN colls c ON c.k = lower(rtrim(j.college, ' '))
