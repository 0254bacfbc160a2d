SELECT hour(hour_start)::INTEGER AS hour_of_day,
  CASE WHEN sum(sample_count) > 0 THEN sum(total)::DOUBLE / sum(sample_count) END AS average_value, server AS series
FROM compact_hourly GROUP BY server, hour(hour_start)
