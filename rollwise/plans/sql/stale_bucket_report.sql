WITH samples AS (SELECT server_id AS series, sampletime AS ts, samplevalue AS value FROM qos_samples), stored AS (SELECT server AS series, hour_start AS bucket, minimum, maximum, average::DOUBLE AS average, total::BIGINT AS total, sample_count::BIGINT AS n FROM compact_hourly),
fresh AS (SELECT series, date_trunc('hour', ts) AS bucket, min(value) AS minimum, max(value) AS maximum,
  CASE WHEN count(value) > 0 THEN sum(value)::DOUBLE / count(value) END AS average,
  sum(value)::BIGINT AS total, count(value)::BIGINT AS n
FROM samples WHERE series IS NOT NULL AND ts IS NOT NULL GROUP BY series, date_trunc('hour', ts))
SELECT coalesce(s.series, f.series) AS series, coalesce(s.bucket, f.bucket) AS bucket,
  CASE WHEN f.series IS NULL THEN 'stored_only' WHEN s.series IS NULL THEN 'fresh_only' ELSE 'differs' END AS status,
  s.n AS stored_n, f.n AS fresh_n
FROM stored s FULL OUTER JOIN fresh f ON s.series = f.series AND s.bucket = f.bucket
WHERE s.series IS NULL OR f.series IS NULL OR s.minimum IS DISTINCT FROM f.minimum OR s.maximum IS DISTINCT FROM f.maximum
   OR s.total IS DISTINCT FROM f.total OR s.n IS DISTINCT FROM f.n
