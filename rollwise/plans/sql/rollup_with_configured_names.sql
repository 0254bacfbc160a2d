SELECT table_id AS "Server", date_trunc('hour', sampletime) AS "Time", min(samplevalue) AS "Minimum", max(samplevalue) AS "Maximum",
  CASE WHEN count(samplevalue) > 0 THEN sum(samplevalue)::DOUBLE / count(samplevalue) END AS "Average",
  sum(samplevalue)::BIGINT AS "Total", count(samplevalue)::BIGINT AS "Count"
FROM keyed_samples GROUP BY table_id, date_trunc('hour', sampletime)
