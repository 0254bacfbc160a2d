WITH samples AS (SELECT server_id AS series, sampletime AS ts, samplevalue AS value FROM qos_samples), stored AS (SELECT server AS series, hour_start AS bucket, minimum, maximum, average::DOUBLE AS average, total::BIGINT AS total, sample_count::BIGINT AS n FROM compact_hourly),
fresh AS (SELECT series, date_trunc('hour', ts) AS bucket, min(value) AS minimum, max(value) AS maximum,
  CASE WHEN count(value) > 0 THEN sum(value)::DOUBLE / count(value) END AS average,
  sum(value)::BIGINT AS total, count(value)::BIGINT AS n
FROM samples WHERE series IS NOT NULL AND ts IS NOT NULL GROUP BY series, date_trunc('hour', ts)),
up AS (SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.series = s.series AND f.bucket = s.bucket)
UNION ALL SELECT * FROM fresh)
SELECT * FROM up ORDER BY series, bucket LIMIT 10
