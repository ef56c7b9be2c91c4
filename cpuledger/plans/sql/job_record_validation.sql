SELECT job_id, mod_ts, 'null_time' AS check_name FROM job_records WHERE start_ts IS NULL OR end_ts IS NULL
UNION ALL SELECT job_id, mod_ts, 'zero_start' FROM job_records WHERE start_ts = TIMESTAMP '1970-01-01 00:00:00'
UNION ALL SELECT job_id, mod_ts, 'end_before_start' FROM job_records
  WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND start_ts <> TIMESTAMP '1970-01-01 00:00:00' AND end_ts < start_ts
UNION ALL SELECT job_id, mod_ts, 'null_hours' FROM job_records WHERE cpu_hours IS NULL
UNION ALL SELECT job_id, mod_ts, 'negative_hours' FROM job_records WHERE cpu_hours < 0
UNION ALL SELECT job_id, mod_ts, 'null_account' FROM job_records WHERE account IS NULL
