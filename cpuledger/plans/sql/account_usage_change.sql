WITH cur AS (${current_jobs}),
b AS (SELECT TIMESTAMP '${start}' AS s, TIMESTAMP '${end}' AS e,
             TIMESTAMP '${start}' - (TIMESTAMP '${end}' - TIMESTAMP '${start}') AS p),
flagged AS (SELECT c.account, c.cpu_hours,
                   (c.start_ts >= b.s AND c.end_ts <= b.e) AS now_,
                   (c.start_ts >= b.p AND c.end_ts <= b.s) AS before_
            FROM cur c, b),
g AS (SELECT lower(rtrim(account)) AS account_key,
             sum(CASE WHEN now_ THEN cpu_hours END) AS hn,
             sum(CASE WHEN before_ THEN cpu_hours END) AS hb
      FROM flagged WHERE now_ OR before_ GROUP BY 1)
SELECT account_key, CAST(hn AS DECIMAL(28,4)) AS hours_now, CAST(hb AS DECIMAL(28,4)) AS hours_before,
       CAST(coalesce(hn, 0) - coalesce(hb, 0) AS DECIMAL(29,4)) AS change
FROM g
