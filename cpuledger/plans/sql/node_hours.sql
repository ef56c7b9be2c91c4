WITH cur AS (${current_jobs}),
j AS (SELECT row_number() OVER () AS rid, node_list,
             CAST(date_trunc('month', end_ts) AS DATE) AS month,
             (epoch_us(end_ts) - epoch_us(start_ts)) / 3600000000.0 AS h
      FROM cur
      WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
        AND start_ts <> TIMESTAMP '1970-01-01 00:00:00' AND end_ts >= start_ts),
items AS (SELECT rid, month, h, node_list, regexp_extract_all(node_list, '[^,\[\]]+(\[[^\]]*\])?') AS its FROM j),
valid AS (
  SELECT * FROM items
  WHERE array_to_string(its, ',') = node_list
    AND list_bool_and(list_transform(its, lambda x: regexp_full_match(x, '[A-Za-z0-9._-]+')
          OR regexp_full_match(x, '[A-Za-z0-9._-]*\[[0-9]+(-[0-9]+)?(,[0-9]+(-[0-9]+)?)*\]')))),
item AS (SELECT rid, month, h, unnest(its) AS it FROM valid),
plain AS (SELECT rid, month, h, it AS host FROM item WHERE regexp_full_match(it, '[A-Za-z0-9._-]+')),
spans AS (
  SELECT rid, month, h, regexp_extract(it, '^([A-Za-z0-9._-]*)\[', 1) AS prefix,
         unnest(string_split(regexp_extract(it, '\[(.*)\]', 1), ',')) AS span
  FROM item WHERE NOT regexp_full_match(it, '[A-Za-z0-9._-]+')),
bad AS (SELECT DISTINCT rid FROM spans
        WHERE span LIKE '%-%' AND CAST(split_part(span, '-', 1) AS BIGINT) > CAST(split_part(span, '-', 2) AS BIGINT)),
single AS (SELECT rid, month, h, prefix || span AS host FROM spans WHERE span NOT LIKE '%-%'),
ranged AS (
  SELECT rid, month, h, prefix || lpad(CAST(n AS VARCHAR), CAST(greatest(length(split_part(span, '-', 1)), length(CAST(n AS VARCHAR))) AS INTEGER), '0') AS host
  FROM (SELECT *, unnest(generate_series(CAST(split_part(span, '-', 1) AS BIGINT),
                                         CAST(split_part(span, '-', 2) AS BIGINT))) AS n
        FROM spans WHERE span LIKE '%-%' AND rid NOT IN (SELECT rid FROM bad))),
hosts AS (SELECT DISTINCT rid, month, h, host FROM (
            SELECT * FROM plain WHERE rid NOT IN (SELECT rid FROM bad)
            UNION ALL SELECT * FROM single WHERE rid NOT IN (SELECT rid FROM bad)
            UNION ALL SELECT * FROM ranged))
SELECT host, month, CAST(count(*) AS BIGINT) AS jobs, sum(h) AS node_hours
FROM hosts GROUP BY 1, 2
