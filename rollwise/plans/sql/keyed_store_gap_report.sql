WITH k AS (
  SELECT table_id AS series, min(sampletime) AS first_ts, max(sampletime) AS last_ts, count(DISTINCT sampletime) AS present
  FROM keyed_samples WHERE sampletime IS NOT NULL GROUP BY table_id)
SELECT series, first_ts, last_ts,
  ((epoch_us(last_ts) - epoch_us(first_ts)) // 1000000 // 300 + 1)::BIGINT AS expected, present::BIGINT AS present,
  ((epoch_us(last_ts) - epoch_us(first_ts)) // 1000000 // 300 + 1 - present)::BIGINT AS missing
FROM k
