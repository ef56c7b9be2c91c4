WITH cur AS (${current_jobs}),
j AS (SELECT lower(rtrim("partition")) AS partition_key, CAST(cpus_req AS BIGINT) AS c,
             greatest(start_ts, TIMESTAMP '${start}') AS s, least(end_ts, TIMESTAMP '${end}') AS e
      FROM cur
      WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND cpus_req IS NOT NULL
        AND start_ts <> TIMESTAMP '1970-01-01 00:00:00' AND end_ts > start_ts),
h AS (SELECT partition_key, c, s, e,
             unnest(generate_series(date_trunc('hour', s), date_trunc('hour', e), INTERVAL 1 HOUR)) AS hour
      FROM j WHERE e > s),
o AS (SELECT hour, partition_key, c,
             epoch_us(least(e, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(s, hour)) AS us
      FROM h)
SELECT hour, partition_key, CAST(count(*) AS BIGINT) AS jobs, sum(c * us) / 3600000000.0 AS cpu_hours
FROM o WHERE us > 0
GROUP BY 1, 2
HAVING sum(c * us) > 0
