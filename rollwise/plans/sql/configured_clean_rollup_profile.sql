WITH stats AS (
  SELECT server_id, count(*) AS n_rows, count(samplevalue) AS nv, sum(samplevalue::HUGEINT) AS s,
    sum(samplevalue::HUGEINT * samplevalue) AS q
  FROM qos_samples WHERE server_id IS NOT NULL GROUP BY server_id),
scoring AS (
  SELECT server_id, s::DOUBLE / nv AS mean, sqrt((nv * q - s * s)::DOUBLE) / nv AS sd
  FROM stats WHERE nv > 1 AND nv * q - s * s > 0 AND nv = n_rows),
flagged AS (
  SELECT x.server_id, x.sampletime FROM qos_samples x JOIN scoring g USING (server_id)
  WHERE round(abs((x.samplevalue::DOUBLE - g.mean) / g.sd), 9) > 1),
fresh AS (
  SELECT x.server_id AS server, date_trunc('hour', x.sampletime) AS hour_start,
    sum(x.samplevalue)::BIGINT AS total, count(x.samplevalue)::BIGINT AS n
  FROM qos_samples x ANTI JOIN flagged f ON f.server_id = x.server_id AND f.sampletime = x.sampletime
  WHERE x.server_id IS NOT NULL AND x.sampletime IS NOT NULL GROUP BY ALL),
stored AS (
  SELECT * FROM fresh
  UNION ALL
  SELECT server, hour_start, total, sample_count FROM compact_hourly ANTI JOIN fresh USING (server, hour_start))
SELECT hour(hour_start)::INTEGER AS "Hours",
  CASE WHEN sum(n) > 0 THEN sum(total)::DOUBLE / sum(n) END AS average_value, server AS "Server"
FROM stored GROUP BY server, hour(hour_start)
