WITH s AS (
  SELECT server_id AS series, sampletime AS ts, received_at,
    epoch_us(received_at) - epoch_us(sampletime) AS late_us
  FROM qos_samples)
SELECT series,
  CASE WHEN ts IS NULL THEN 'no_time' WHEN late_us < 0 THEN 'clock_ahead' WHEN late_us <= 90000000 THEN 'on_time'
       WHEN late_us <= 3600000000 THEN 'minutes' WHEN late_us <= 86400000000 THEN 'hours' ELSE 'days' END AS band,
  count(*)::BIGINT AS row_count
FROM s GROUP BY ALL
