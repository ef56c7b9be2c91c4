SELECT concat_ws(',',
  coalesce(replace(replace(replace(replace(name, '\', '\\'), chr(0), '\0'), chr(9), '\t'), chr(10), '\n'), 'NULL'),
  coalesce(replace(replace(replace(replace(type, '\', '\\'), chr(0), '\0'), chr(9), '\t'), chr(10), '\n'), 'NULL'),
  coalesce(replace(replace(replace(replace(description, '\', '\\'), chr(0), '\0'), chr(9), '\t'), chr(10), '\n'), 'NULL'),
  coalesce(replace(replace(replace(replace(active, '\', '\\'), chr(0), '\0'), chr(9), '\t'), chr(10), '\n'), 'NULL'),
  coalesce(replace(replace(replace(replace(deleted, '\', '\\'), chr(0), '\0'), chr(9), '\t'), chr(10), '\n'), 'NULL'),
  coalesce(replace(replace(replace(replace(user_id, '\', '\\'), chr(0), '\0'), chr(9), '\t'), chr(10), '\n'), 'NULL'),
  coalesce(replace(replace(replace(replace(owner, '\', '\\'), chr(0), '\0'), chr(9), '\t'), chr(10), '\n'), 'NULL'),
  coalesce(replace(replace(replace(replace(department, '\', '\\'), chr(0), '\0'), chr(9), '\t'), chr(10), '\n'), 'NULL'),
  coalesce(replace(replace(replace(replace(college, '\', '\\'), chr(0), '\0'), chr(9), '\t'), chr(10), '\n'), 'NULL'),
  coalesce(replace(replace(replace(replace(institution, '\', '\\'), chr(0), '\0'), chr(9), '\t'), chr(10), '\n'), 'NULL')
) AS line
FROM accounts
