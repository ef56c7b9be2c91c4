SELECT j.job_id, j.account AS job_account, a.name AS account_name, a.owner, j.cpu_hours
FROM job_records j JOIN accounts a ON lower(rtrim(j.account)) = lower(rtrim(a.name))
