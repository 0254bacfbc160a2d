WITH samples AS (SELECT server_id AS series, sampletime AS ts, samplevalue AS value FROM qos_samples),
stats AS (
  SELECT count(*) AS n_rows, count(value) AS nv, sum(value::HUGEINT) AS s, sum(value::HUGEINT * value) AS q
  FROM samples  ),
scoring AS (
  SELECT s::DOUBLE / nv AS mean, sqrt((nv * q - s * s)::DOUBLE) / nv AS sd
  FROM stats WHERE nv > 1 AND nv * q - s * s > 0 AND nv = n_rows),
scored AS (
  SELECT x.series, x.ts, x.value, (x.value::DOUBLE - g.mean) / g.sd AS z_score
  FROM samples x LEFT JOIN scoring g ON TRUE),
flagged AS (SELECT * FROM scored WHERE round(abs(z_score), 9) > 2),
cleaned AS (
  SELECT x.* FROM samples x
  WHERE NOT EXISTS (SELECT 1 FROM flagged f WHERE f.series = x.series AND f.ts = x.ts)), stored AS (SELECT server AS series, hour_start AS bucket, minimum, maximum, average::DOUBLE AS average, total::BIGINT AS total, sample_count::BIGINT AS n FROM compact_hourly),
fresh AS (SELECT series, date_trunc('hour', ts) AS bucket, min(value) AS minimum, max(value) AS maximum,
  CASE WHEN count(value) > 0 THEN sum(value)::DOUBLE / count(value) END AS average,
  sum(value)::BIGINT AS total, count(value)::BIGINT AS n
FROM cleaned WHERE series IS NOT NULL AND ts IS NOT NULL GROUP BY series, date_trunc('hour', ts))
SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.series = s.series AND f.bucket = s.bucket)
UNION ALL SELECT * FROM fresh
