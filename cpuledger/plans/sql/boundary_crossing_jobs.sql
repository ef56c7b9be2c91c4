WITH cur AS (${current_jobs})
SELECT job_id, start_ts, end_ts, cpu_hours,
       CASE WHEN start_ts < TIMESTAMP '${start}' AND end_ts <= TIMESTAMP '${end}' THEN 'start'
            WHEN start_ts >= TIMESTAMP '${start}' AND end_ts > TIMESTAMP '${end}' THEN 'end'
            ELSE 'both' END AS side
FROM cur
WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
  AND start_ts < TIMESTAMP '${end}' AND end_ts > TIMESTAMP '${start}'
  AND NOT (start_ts >= TIMESTAMP '${start}' AND end_ts <= TIMESTAMP '${end}')
