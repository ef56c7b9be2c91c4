WITH RECURSIVE cur AS (${current_jobs}),
e AS (SELECT DISTINCT '1' || lower(rtrim(user_id)) AS a, '0' || lower(rtrim(account)) AS b
      FROM cur WHERE user_id IS NOT NULL AND account IS NOT NULL),
und AS (SELECT a AS x, b AS y FROM e UNION SELECT b, a FROM e),
reach(x, y) AS (
  SELECT DISTINCT x, x FROM und
  UNION
  SELECT r.x, u.y FROM reach r JOIN und u ON r.y = u.x),
root AS (SELECT x AS node, min(y) AS root FROM reach GROUP BY 1),
sizes AS (SELECT root, count(*) FILTER (WHERE node LIKE '1%') AS group_users,
                 count(*) FILTER (WHERE node LIKE '0%') AS group_accounts FROM root GROUP BY 1)
SELECT substring(r.node, 2) AS user_key, substring(r.root, 2) AS group_id,
       CAST(s.group_users AS BIGINT) AS group_users, CAST(s.group_accounts AS BIGINT) AS group_accounts
FROM root r JOIN sizes s USING (root)
WHERE r.node LIKE '1%'
