SELECT a.name, a.type, a.description, a.active, a.deleted, a.user_id, a.owner, p.email,
       a.department, a.college, a.institution
FROM accounts a JOIN people p ON lower(rtrim(a.user_id)) = lower(rtrim(p.name))
