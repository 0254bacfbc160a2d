WITH stored AS (SELECT server AS series, hour_start AS bucket, minimum, maximum, average::DOUBLE AS average, total::BIGINT AS total, sample_count::BIGINT AS n FROM compact_hourly)
SELECT * FROM stored ORDER BY series, bucket LIMIT 10
