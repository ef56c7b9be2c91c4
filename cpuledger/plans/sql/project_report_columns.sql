SELECT user_id, full_name, job_id, account, job_name, "partition", cpus_req, memory, node_list,
       nodes_alloc, node_inx, exit_code, state, submit_ts, eligible_ts, start_ts, end_ts,
       time_limit, wait, runtime, cpu_hours
FROM job_records
