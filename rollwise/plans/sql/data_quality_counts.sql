WITH s AS (SELECT server_id AS series, sampletime AS ts, samplevalue AS value, received_at, batch_id FROM qos_samples),
d AS (SELECT series, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM s) GROUP BY series),
k AS (SELECT series, count(DISTINCT ts) AS distinct_ts FROM s GROUP BY series)
SELECT s.series, count(*)::BIGINT AS row_count, (count(*) - count(value))::BIGINT AS null_values,
  (count(*) - count(ts))::BIGINT AS null_times, (count(*) - any_value(d.distinct_rows))::BIGINT AS repeated_rows,
  (count(ts) - any_value(k.distinct_ts))::BIGINT AS repeated_keys,
  count(*) FILTER (WHERE value < 30 OR value > 50)::BIGINT AS out_of_band,
  count(*) FILTER (WHERE ts < TIMESTAMP '2024-01-01 00:00:00')::BIGINT AS before_2024
FROM s JOIN d ON s.series IS NOT DISTINCT FROM d.series JOIN k ON s.series IS NOT DISTINCT FROM k.series
GROUP BY s.series
