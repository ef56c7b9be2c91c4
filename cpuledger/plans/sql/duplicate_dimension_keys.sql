SELECT 'accounts' AS table_name, lower(rtrim(name)) AS key_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (name, type, description, active, deleted, user_id, owner, department, college, institution)) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT name) AS BIGINT) AS spellings
FROM accounts WHERE name IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'people', lower(rtrim(name)), count(*), count(DISTINCT (name, email)), count(DISTINCT name)
FROM people WHERE name IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'departments', lower(rtrim(name)), count(*),
       count(DISTINCT (name, url, description, report_name, college, institution)), count(DISTINCT name)
FROM departments WHERE name IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'colleges', lower(rtrim(name)), count(*), count(DISTINCT (name, description, report_name)),
       count(DISTINCT name)
FROM colleges WHERE name IS NOT NULL GROUP BY 2 HAVING count(*) > 1
