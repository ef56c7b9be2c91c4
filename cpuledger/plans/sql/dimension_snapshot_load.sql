SELECT 'accounts' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT lower(rtrim(name))) AS BIGINT) AS distinct_keys,
       CAST(count(*) - count(name) AS BIGINT) AS null_keys,
       CAST((SELECT count(*) FROM (SELECT lower(rtrim(name)) FROM accounts WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS repeated_keys
FROM accounts
UNION ALL
SELECT 'people', count(*), count(DISTINCT lower(rtrim(name))), count(*) - count(name),
       (SELECT count(*) FROM (SELECT lower(rtrim(name)) FROM people WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
FROM people
UNION ALL
SELECT 'departments', count(*), count(DISTINCT lower(rtrim(name))), count(*) - count(name),
       (SELECT count(*) FROM (SELECT lower(rtrim(name)) FROM departments WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
FROM departments
UNION ALL
SELECT 'colleges', count(*), count(DISTINCT lower(rtrim(name))), count(*) - count(name),
       (SELECT count(*) FROM (SELECT lower(rtrim(name)) FROM colleges WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
FROM colleges
