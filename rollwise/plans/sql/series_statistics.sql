WITH samples AS (SELECT server_id AS series, sampletime AS ts, samplevalue AS value FROM qos_samples),
stats AS (
  SELECT series, count(*) AS n_rows, count(value) AS nv, sum(value::HUGEINT) AS s, sum(value::HUGEINT * value) AS q
  FROM samples WHERE series IS NOT NULL GROUP BY series)
SELECT series, n_rows::BIGINT AS row_count, nv::BIGINT AS value_count,
  CASE WHEN nv > 0 THEN s::DOUBLE / nv END AS mean,
  CASE WHEN nv > 0 THEN sqrt((nv * q - s * s)::DOUBLE) / nv END AS stddev_pop
FROM stats
