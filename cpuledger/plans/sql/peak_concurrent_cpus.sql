WITH cur AS (${current_jobs}),
j AS (SELECT lower(rtrim("partition")) AS pk, CAST(cpus_req AS BIGINT) AS c, start_ts AS s, end_ts AS e
      FROM cur
      WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND cpus_req IS NOT NULL
        AND start_ts <> TIMESTAMP '1970-01-01 00:00:00' AND end_ts > start_ts),
days AS (SELECT DISTINCT pk, CAST(unnest(generate_series(CAST(s AS DATE), CAST(e AS DATE), INTERVAL 1 DAY)) AS TIMESTAMP) AS t FROM j),
cand AS (SELECT pk, s AS t FROM j UNION SELECT pk, t FROM days),
lv AS (SELECT c.pk, c.t, sum(j.c) AS level
       FROM cand c JOIN j ON j.pk IS NOT DISTINCT FROM c.pk AND j.s <= c.t AND c.t < j.e
       GROUP BY 1, 2),
pk_day AS (SELECT pk, CAST(t AS DATE) AS day, t, level, max(level) OVER (PARTITION BY pk, CAST(t AS DATE)) AS peak
           FROM lv WHERE level > 0)
SELECT pk AS partition_key, day, CAST(max(peak) AS BIGINT) AS peak_cpus, min(t) AS peak_at
FROM pk_day WHERE level = peak
GROUP BY 1, 2
