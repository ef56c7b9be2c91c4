WITH cur AS (${current_jobs}),
monthly AS (
  SELECT lower(rtrim(account)) AS account_key, CAST(date_trunc('month', end_ts) AS DATE) AS month,
         CAST(sum(coalesce(cpu_hours, 0)) AS DECIMAL(18,4)) AS h
  FROM cur WHERE end_ts IS NOT NULL GROUP BY 1, 2),
base AS (
  SELECT m.account_key, m.month, count(b.h) AS active, sum(b.h) AS s, sum(CAST(b.h AS DECIMAL(38,4)) * CAST(b.h AS DECIMAL(38,4))) AS q
  FROM monthly m JOIN monthly b
    ON b.account_key IS NOT DISTINCT FROM m.account_key
   AND b.month >= m.month - INTERVAL 6 MONTH AND b.month < m.month
  GROUP BY 1, 2),
stats AS (
  SELECT m.account_key, m.month, CAST(m.h AS DOUBLE) AS cpu_hours,
         CAST(b.s AS DOUBLE) / 6.0 AS baseline_mean,
         sqrt(greatest(CAST(b.q AS DOUBLE) / 6.0 - (CAST(b.s AS DOUBLE) / 6.0) * (CAST(b.s AS DOUBLE) / 6.0), 0.0)) AS baseline_sd,
         b.active
  FROM monthly m JOIN base b ON b.account_key IS NOT DISTINCT FROM m.account_key AND b.month = m.month)
SELECT account_key, month, cpu_hours, baseline_mean, baseline_sd
FROM stats WHERE active >= 3 AND cpu_hours > baseline_mean + 3 * baseline_sd
