SELECT concat_ws(',',
  coalesce('"' || replace(replace(replace(replace(user_id, '\', '\\'), '"', '\"'), chr(0), '\0'), chr(10), '\' || chr(10)) || '"', '\N'),
  coalesce('"' || replace(replace(replace(replace(full_name, '\', '\\'), '"', '\"'), chr(0), '\0'), chr(10), '\' || chr(10)) || '"', '\N'),
  coalesce('"' || replace(replace(replace(replace(CAST(job_id AS VARCHAR), '\', '\\'), '"', '\"'), chr(0), '\0'), chr(10), '\' || chr(10)) || '"', '\N'),
  coalesce('"' || replace(replace(replace(replace(account, '\', '\\'), '"', '\"'), chr(0), '\0'), chr(10), '\' || chr(10)) || '"', '\N'),
  coalesce('"' || replace(replace(replace(replace(job_name, '\', '\\'), '"', '\"'), chr(0), '\0'), chr(10), '\' || chr(10)) || '"', '\N'),
  coalesce('"' || replace(replace(replace(replace("partition", '\', '\\'), '"', '\"'), chr(0), '\0'), chr(10), '\' || chr(10)) || '"', '\N'),
  coalesce('"' || replace(replace(replace(replace(CAST(cpus_req AS VARCHAR), '\', '\\'), '"', '\"'), chr(0), '\0'), chr(10), '\' || chr(10)) || '"', '\N'),
  coalesce('"' || replace(replace(replace(replace(memory, '\', '\\'), '"', '\"'), chr(0), '\0'), chr(10), '\' || chr(10)) || '"', '\N'),
  coalesce('"' || replace(replace(replace(replace(node_list, '\', '\\'), '"', '\"'), chr(0), '\0'), chr(10), '\' || chr(10)) || '"', '\N'),
  coalesce('"' || replace(replace(replace(replace(CAST(nodes_alloc AS VARCHAR), '\', '\\'), '"', '\"'), chr(0), '\0'), chr(10), '\' || chr(10)) || '"', '\N'),
  coalesce('"' || replace(replace(replace(replace(node_inx, '\', '\\'), '"', '\"'), chr(0), '\0'), chr(10), '\' || chr(10)) || '"', '\N'),
  coalesce('"' || replace(replace(replace(replace(exit_code, '\', '\\'), '"', '\"'), chr(0), '\0'), chr(10), '\' || chr(10)) || '"', '\N'),
  coalesce('"' || replace(replace(replace(replace(state, '\', '\\'), '"', '\"'), chr(0), '\0'), chr(10), '\' || chr(10)) || '"', '\N'),
  coalesce('"' || replace(replace(replace(replace(CASE WHEN microsecond(submit_ts) % 1000000 = 0 THEN strftime(submit_ts, '%Y-%m-%d %H:%M:%S') ELSE strftime(submit_ts, '%Y-%m-%d %H:%M:%S.%f') END, '\', '\\'), '"', '\"'), chr(0), '\0'), chr(10), '\' || chr(10)) || '"', '\N'),
  coalesce('"' || replace(replace(replace(replace(CASE WHEN microsecond(eligible_ts) % 1000000 = 0 THEN strftime(eligible_ts, '%Y-%m-%d %H:%M:%S') ELSE strftime(eligible_ts, '%Y-%m-%d %H:%M:%S.%f') END, '\', '\\'), '"', '\"'), chr(0), '\0'), chr(10), '\' || chr(10)) || '"', '\N'),
  coalesce('"' || replace(replace(replace(replace(CASE WHEN microsecond(start_ts) % 1000000 = 0 THEN strftime(start_ts, '%Y-%m-%d %H:%M:%S') ELSE strftime(start_ts, '%Y-%m-%d %H:%M:%S.%f') END, '\', '\\'), '"', '\"'), chr(0), '\0'), chr(10), '\' || chr(10)) || '"', '\N'),
  coalesce('"' || replace(replace(replace(replace(CASE WHEN microsecond(end_ts) % 1000000 = 0 THEN strftime(end_ts, '%Y-%m-%d %H:%M:%S') ELSE strftime(end_ts, '%Y-%m-%d %H:%M:%S.%f') END, '\', '\\'), '"', '\"'), chr(0), '\0'), chr(10), '\' || chr(10)) || '"', '\N'),
  coalesce('"' || replace(replace(replace(replace(time_limit, '\', '\\'), '"', '\"'), chr(0), '\0'), chr(10), '\' || chr(10)) || '"', '\N'),
  coalesce('"' || replace(replace(replace(replace(wait, '\', '\\'), '"', '\"'), chr(0), '\0'), chr(10), '\' || chr(10)) || '"', '\N'),
  coalesce('"' || replace(replace(replace(replace(runtime, '\', '\\'), '"', '\"'), chr(0), '\0'), chr(10), '\' || chr(10)) || '"', '\N'),
  coalesce('"' || replace(replace(replace(replace(CAST(cpu_hours AS VARCHAR), '\', '\\'), '"', '\"'), chr(0), '\0'), chr(10), '\' || chr(10)) || '"', '\N')
) AS line
FROM job_records
