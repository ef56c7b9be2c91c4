SELECT name, regexp_replace(description, '(?i)${old}', '${new}', 'g') AS description FROM accounts
