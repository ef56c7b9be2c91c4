SELECT a.name, a.user_id, a.owner,
       CASE WHEN a.user_id IS NULL THEN 'no owner' ELSE 'unknown owner' END AS reason
FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM people p WHERE lower(rtrim(p.name)) = lower(rtrim(a.user_id)))
