SELECT count(*) FILTER (WHERE samplevalue < 30 OR samplevalue > 50)::BIGINT AS out_of_band FROM qos_samples
