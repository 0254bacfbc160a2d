WITH samples AS (SELECT server_id AS series, sampletime AS ts, samplevalue AS value FROM qos_samples),
landed AS (SELECT series, ts, min(value) AS lo, max(value) AS hi FROM samples WHERE series IS NOT NULL AND ts IS NOT NULL GROUP BY series, ts),
stored AS (SELECT table_id AS series, sampletime AS ts, samplevalue AS sv FROM keyed_samples),
j AS (SELECT coalesce(l.series, s.series) AS series, l.series IS NOT NULL AS in_l, s.series IS NOT NULL AS in_s,
        coalesce(l.series IS NOT NULL AND s.series IS NOT NULL AND s.sv IS NOT NULL AND (l.lo <> s.sv OR l.hi <> s.sv), FALSE) AS dis
      FROM landed l FULL OUTER JOIN stored s ON l.series = s.series AND l.ts = s.ts)
SELECT series, count(*) FILTER (WHERE in_l AND in_s)::BIGINT AS both, count(*) FILTER (WHERE NOT in_l)::BIGINT AS stored_only,
  count(*) FILTER (WHERE NOT in_s)::BIGINT AS landed_only, count(*) FILTER (WHERE dis)::BIGINT AS disagree
FROM j GROUP BY series
