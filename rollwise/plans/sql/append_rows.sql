SELECT table_id AS series, sampletime AS ts, samplevalue AS value FROM keyed_samples
UNION ALL SELECT table_id, sampletime, samplevalue FROM sample_batch
