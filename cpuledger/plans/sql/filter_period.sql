SELECT job_id, user_id, full_name, account, job_name, "partition", qos, cpus_req, memory, node_list,
       nodes_alloc, node_inx, exit_code, state, submit_ts, eligible_ts, start_ts, end_ts, time_limit,
       wait, runtime, cpu_hours, department, department_report_name, college, institution, mod_ts
FROM job_records
WHERE start_ts >= TIMESTAMP '${start}' AND end_ts <= TIMESTAMP '${end}'
