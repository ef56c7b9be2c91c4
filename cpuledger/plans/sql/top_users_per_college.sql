WITH cur AS (${current_jobs}),
inside AS (SELECT * FROM cur WHERE start_ts >= TIMESTAMP '${start}' AND end_ts <= TIMESTAMP '${end}' AND user_id IS NOT NULL),
sums AS (SELECT lower(rtrim(college)) AS college_key, lower(rtrim(user_id)) AS user_key,
                CAST(sum(cpu_hours) AS DECIMAL(28,4)) AS cpu_hours FROM inside GROUP BY 1, 2),
ranked AS (SELECT college_key,
                  CAST(row_number() OVER (PARTITION BY college_key ORDER BY cpu_hours DESC NULLS LAST, user_key) AS INTEGER) AS rank,
                  user_key, cpu_hours FROM sums)
SELECT * FROM ranked WHERE rank <= ${top_users}
