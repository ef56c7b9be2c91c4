WITH cur AS (${current_jobs})
SELECT CAST(date_trunc('month', end_ts) AS DATE) AS month, lower(rtrim(college)) AS college_key,
       CAST(count(DISTINCT lower(rtrim(user_id))) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS jobs
FROM cur WHERE end_ts IS NOT NULL
GROUP BY 1, 2
