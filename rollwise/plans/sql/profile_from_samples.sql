WITH samples AS (SELECT server_id AS series, sampletime AS ts, samplevalue AS value FROM qos_samples)
SELECT hour(ts)::INTEGER AS hour_of_day,
  CASE WHEN count(value) > 0 THEN sum(value)::DOUBLE / count(value) END AS average_value, series
FROM samples WHERE series IS NOT NULL AND ts IS NOT NULL GROUP BY series, hour(ts)
