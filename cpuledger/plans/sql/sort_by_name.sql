SELECT row_number() OVER (ORDER BY lower(rtrim(name)) NULLS FIRST, name NULLS FIRST,
         type NULLS FIRST, description NULLS FIRST, active NULLS FIRST, deleted NULLS FIRST,
         user_id NULLS FIRST, owner NULLS FIRST, department NULLS FIRST, college NULLS FIRST,
         institution NULLS FIRST) AS position,
       name, type, description, active, deleted, user_id, owner, department, college, institution
FROM accounts
