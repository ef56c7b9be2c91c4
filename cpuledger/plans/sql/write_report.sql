WITH doc AS (
  SELECT CAST(1 AS BIGINT) AS position, '${cluster} department names' AS line
  UNION ALL SELECT 2, 'NAME,URL,DESCRIPTION,REPORTNAME,COLLEGE,INSTITUTION'
  UNION ALL
  SELECT 2 + row_number() OVER (ORDER BY lower(rtrim(college)) NULLS FIRST, lower(rtrim(name)) NULLS FIRST,
           name NULLS FIRST, url NULLS FIRST, description NULLS FIRST, report_name NULLS FIRST,
           college NULLS FIRST, institution NULLS FIRST),
         concat_ws(',',
           coalesce(replace(replace(replace(replace(name, '\', '\\'), chr(0), '\0'), chr(9), '\t'), chr(10), '\n'), 'NULL'),
           coalesce(replace(replace(replace(replace(url, '\', '\\'), chr(0), '\0'), chr(9), '\t'), chr(10), '\n'), 'NULL'),
           coalesce(replace(replace(replace(replace(description, '\', '\\'), chr(0), '\0'), chr(9), '\t'), chr(10), '\n'), 'NULL'),
           coalesce(replace(replace(replace(replace(report_name, '\', '\\'), chr(0), '\0'), chr(9), '\t'), chr(10), '\n'), 'NULL'),
           coalesce(replace(replace(replace(replace(college, '\', '\\'), chr(0), '\0'), chr(9), '\t'), chr(10), '\n'), 'NULL'),
           coalesce(replace(replace(replace(replace(institution, '\', '\\'), chr(0), '\0'), chr(9), '\t'), chr(10), '\n'), 'NULL'))
  FROM departments)
SELECT position, regexp_replace(line, '(?i)${old}', '${new}', 'g') AS line FROM doc
