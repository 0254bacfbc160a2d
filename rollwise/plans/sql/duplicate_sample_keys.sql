WITH samples AS (SELECT server_id AS series, sampletime AS ts, samplevalue AS value FROM qos_samples)
SELECT series, ts, count(*)::BIGINT AS row_count, count(DISTINCT value)::BIGINT AS distinct_values, count(DISTINCT value) > 1 AS conflicting
FROM samples WHERE series IS NOT NULL AND ts IS NOT NULL GROUP BY series, ts HAVING count(*) >= 2
