WITH samples AS (SELECT server_id AS series, sampletime AS ts, samplevalue AS value FROM qos_samples)
SELECT sum(value)::BIGINT AS total FROM samples WHERE series = 1 AND ts < TIMESTAMP '2024-01-01 01:00:00'
