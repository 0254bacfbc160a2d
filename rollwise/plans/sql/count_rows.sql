SELECT 'qos_samples' AS table_name, count(*)::BIGINT AS row_count FROM qos_samples
UNION ALL SELECT 'keyed_samples', count(*)::BIGINT FROM keyed_samples
UNION ALL SELECT 'sample_batch', count(*)::BIGINT FROM sample_batch
UNION ALL SELECT 'compact_hourly', count(*)::BIGINT FROM compact_hourly
