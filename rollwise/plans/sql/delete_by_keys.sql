WITH samples AS (SELECT server_id AS series, sampletime AS ts, samplevalue AS value FROM qos_samples)
SELECT * FROM samples x WHERE NOT EXISTS (SELECT 1 FROM keyed_samples k WHERE k.table_id = x.series AND k.sampletime = x.ts)
