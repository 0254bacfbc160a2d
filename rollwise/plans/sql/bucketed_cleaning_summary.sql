WITH samples AS (SELECT server_id AS series, sampletime AS ts, samplevalue AS value FROM qos_samples),
stats AS (
  SELECT series, count(*) AS n_rows, count(value) AS nv, sum(value::HUGEINT) AS s, sum(value::HUGEINT * value) AS q
  FROM samples WHERE series IS NOT NULL GROUP BY series),
scoring AS (
  SELECT series, s::DOUBLE / nv AS mean, sqrt((nv * q - s * s)::DOUBLE) / nv AS sd
  FROM stats WHERE nv > 1 AND nv * q - s * s > 0 AND nv = n_rows),
scored AS (
  SELECT x.series, x.ts, x.value, (x.value::DOUBLE - g.mean) / g.sd AS z_score
  FROM samples x LEFT JOIN scoring g ON x.series = g.series),
flagged AS (SELECT * FROM scored WHERE round(abs(z_score), 9) > 1),
marked AS (
  SELECT x.series, x.value,
    EXISTS (SELECT 1 FROM flagged f WHERE f.series = x.series AND f.ts = x.ts) AS hit
  FROM samples x WHERE x.series IS NOT NULL)
SELECT series, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE hit)::BIGINT AS removed,
  min(value) FILTER (WHERE NOT hit) AS minimum, max(value) FILTER (WHERE NOT hit) AS maximum,
  CASE WHEN count(value) FILTER (WHERE NOT hit) > 0
    THEN (sum(value) FILTER (WHERE NOT hit))::DOUBLE / count(value) FILTER (WHERE NOT hit) END AS average
FROM marked GROUP BY series
