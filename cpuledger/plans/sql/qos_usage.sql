WITH cur AS (${current_jobs})
SELECT lower(rtrim(qos)) AS qos_key, lower(rtrim("partition")) AS partition_key, count(*) AS jobs,
       CAST(round(sum(cpu_hours)) AS BIGINT) AS cpu_hours
FROM cur
WHERE start_ts >= TIMESTAMP '${start}' AND end_ts <= TIMESTAMP '${end}'
GROUP BY 1, 2
