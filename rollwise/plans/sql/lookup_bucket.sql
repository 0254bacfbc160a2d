SELECT total::BIGINT AS total, sample_count::BIGINT AS n FROM compact_hourly WHERE server = 1 AND hour_start = TIMESTAMP '2024-01-01 00:00:00'
