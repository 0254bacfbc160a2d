WITH b AS (SELECT * FROM sample_batch),
bad AS (
  SELECT count(*) AS v FROM (
    SELECT 1 FROM b WHERE table_id IS NULL OR sampletime IS NULL
    UNION ALL SELECT 1 FROM b WHERE table_id IS NOT NULL AND sampletime IS NOT NULL GROUP BY table_id, sampletime HAVING count(*) > 1
    UNION ALL SELECT 1 FROM b JOIN keyed_samples k ON k.table_id = b.table_id AND k.sampletime = b.sampletime))
SELECT table_id AS series, sampletime AS ts, samplevalue AS value FROM keyed_samples
UNION ALL SELECT table_id, sampletime, samplevalue FROM b WHERE (SELECT v FROM bad) = 0
