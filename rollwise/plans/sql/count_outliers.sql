WITH samples AS (SELECT server_id AS series, sampletime AS ts, samplevalue AS value FROM qos_samples),
gstats AS (
  SELECT count(*) AS n_rows, count(value) AS nv, sum(value::HUGEINT) AS s, sum(value::HUGEINT * value) AS q
  FROM samples  ),
gscoring AS (
  SELECT s::DOUBLE / nv AS mean, sqrt((nv * q - s * s)::DOUBLE) / nv AS sd
  FROM gstats WHERE nv > 1 AND nv * q - s * s > 0 AND nv = n_rows),
gscored AS (
  SELECT x.series, x.ts, x.value, (x.value::DOUBLE - g.mean) / g.sd AS z_score
  FROM samples x LEFT JOIN gscoring g ON TRUE),
stats AS (
  SELECT series, count(*) AS n_rows, count(value) AS nv, sum(value::HUGEINT) AS s, sum(value::HUGEINT * value) AS q
  FROM samples WHERE series IS NOT NULL GROUP BY series),
scoring AS (
  SELECT series, s::DOUBLE / nv AS mean, sqrt((nv * q - s * s)::DOUBLE) / nv AS sd
  FROM stats WHERE nv > 1 AND nv * q - s * s > 0 AND nv = n_rows),
scored AS (
  SELECT x.series, x.ts, x.value, (x.value::DOUBLE - g.mean) / g.sd AS z_score
  FROM samples x LEFT JOIN scoring g ON x.series = g.series)
SELECT 'global' AS mode, count(*) FILTER (WHERE round(abs(z_score), 9) > 1)::BIGINT AS flagged FROM gscored
UNION ALL
SELECT 'series' AS mode, count(*) FILTER (WHERE round(abs(z_score), 9) > 1)::BIGINT AS flagged FROM scored
