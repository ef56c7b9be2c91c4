SELECT row_number() OVER (ORDER BY job_id NULLS FIRST, start_ts NULLS FIRST, mod_ts NULLS FIRST,
         state NULLS FIRST, cpu_hours NULLS FIRST) AS position,
       job_id, start_ts, mod_ts, state, cpu_hours
FROM job_records
