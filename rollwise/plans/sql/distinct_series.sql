SELECT DISTINCT server_id AS series FROM qos_samples
