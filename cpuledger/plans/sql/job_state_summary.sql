WITH cur AS (${current_jobs}),
inside AS (SELECT * FROM cur WHERE start_ts >= TIMESTAMP '${start}' AND end_ts <= TIMESTAMP '${end}')
SELECT lower(rtrim("partition")) AS partition_key,
       upper(regexp_extract(state, '^\s*(\S*)', 1)) AS state_class,
       CAST(count(*) AS BIGINT) AS jobs, CAST(sum(cpu_hours) AS DECIMAL(28,4)) AS cpu_hours
FROM inside GROUP BY 1, 2
