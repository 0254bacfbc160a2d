WITH samples AS (SELECT server_id AS series, sampletime AS ts, samplevalue AS value FROM qos_samples)
SELECT series, date_trunc('hour', ts) AS bucket, count(value)::BIGINT AS n, count(*) FILTER (WHERE value < 30 OR value > 50)::BIGINT AS out_of_band
FROM samples WHERE series IS NOT NULL AND ts IS NOT NULL GROUP BY series, date_trunc('hour', ts)
