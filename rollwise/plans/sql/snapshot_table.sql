SELECT 'cleaned_data' AS tag, * FROM qos_samples UNION ALL SELECT 'original_data' AS tag, * FROM qos_samples
