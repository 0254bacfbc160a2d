WITH latest AS (
    SELECT server_id AS table_id, samplevalue, sampletime FROM qos_samples
    WHERE server_id IS NOT NULL AND sampletime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY server_id, sampletime ORDER BY received_at DESC, samplevalue DESC NULLS LAST) = 1
)
SELECT table_id, samplevalue, sampletime FROM keyed_samples
UNION ALL
SELECT * FROM latest ANTI JOIN keyed_samples USING (table_id, sampletime)
