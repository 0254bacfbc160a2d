WITH b AS (SELECT table_id AS series, sampletime AS ts FROM sample_batch),
c AS (SELECT series, ts, count(*)::BIGINT AS row_count FROM b WHERE series IS NOT NULL AND ts IS NOT NULL GROUP BY series, ts)
SELECT series, ts, 'null_key' AS reason, 1::BIGINT AS row_count FROM b WHERE series IS NULL OR ts IS NULL
UNION ALL SELECT series, ts, 'repeated_in_batch', row_count FROM c WHERE row_count > 1
UNION ALL SELECT c.series, c.ts, 'already_stored', c.row_count FROM c JOIN keyed_samples k ON k.table_id = c.series AND k.sampletime = c.ts
