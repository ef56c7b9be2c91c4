SELECT 'accounts_${cluster}.csv' AS file_name, CAST(count(*) AS BIGINT) AS data_lines FROM (${sql:account_directory}) AS r
UNION ALL SELECT 'department_names_${cluster}.csv', count(*) FROM (${sql:department_directory}) AS r
UNION ALL SELECT 'account_usage_${cluster}.csv', count(*) FROM (${sql:account_usage}) AS r
UNION ALL SELECT 'college_usage_${cluster}.csv', count(*) FROM (${sql:college_usage}) AS r
UNION ALL SELECT 'college_partition_usage_${cluster}.csv', count(*) FROM (${sql:college_partition_usage}) AS r
UNION ALL SELECT 'department_partition_usage_${cluster}.csv', count(*) FROM (${sql:department_partition_usage}) AS r
UNION ALL SELECT 'jobs_run_by_single_user_${login}_${cluster}.csv', count(*) FROM (${sql:user_jobs}) AS r
