WITH ticks AS (
  SELECT q.server_id AS series, sampletime AS ts,
    (epoch_us(sampletime) - epoch_us(TIMESTAMP '2024-01-01')) // CASE WHEN cadence_us > 0 THEN cadence_us END AS tick
  FROM qos_samples q LEFT JOIN server_cadence c ON q.server_id = c.server_id
  WHERE q.server_id IS NOT NULL AND sampletime >= TIMESTAMP '2024-01-01' AND sampletime < TIMESTAMP '2025-01-01')
SELECT series, min(ts) AS first_ts, max(ts) AS last_ts, max(tick) - min(tick) + 1 AS expected,
  nullif(count(DISTINCT tick), 0) AS present, max(tick) - min(tick) + 1 - count(DISTINCT tick) AS missing
FROM ticks GROUP BY series
