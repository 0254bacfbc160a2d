WITH samples AS (SELECT server_id AS series, sampletime AS ts, samplevalue AS value FROM qos_samples),
stats AS (
  SELECT series, count(*) AS n_rows, count(value) AS nv, sum(value::HUGEINT) AS s, sum(value::HUGEINT * value) AS q
  FROM samples WHERE series IS NOT NULL GROUP BY series),
scoring AS (
  SELECT series, s::DOUBLE / nv AS mean, sqrt((nv * q - s * s)::DOUBLE) / nv AS sd
  FROM stats WHERE nv > 1 AND nv * q - s * s > 0 AND nv = n_rows),
scored AS (
  SELECT x.series, x.ts, x.value, (x.value::DOUBLE - g.mean) / g.sd AS z_score
  FROM samples x LEFT JOIN scoring g ON x.series = g.series),
flagged AS (SELECT * FROM scored WHERE round(abs(z_score), 9) > 1),
cleaned AS (
  SELECT x.* FROM samples x
  WHERE NOT EXISTS (SELECT 1 FROM flagged f WHERE f.series = x.series AND f.ts = x.ts)),
profile AS (
  SELECT series, hour(ts) AS hour_of_day, avg(value) AS typical
  FROM cleaned WHERE series IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
hours AS (
  SELECT series, date_trunc('hour', ts) AS bucket, avg(value) AS average, count(value) AS n
  FROM samples WHERE series IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT series, bucket, average, typical, n
FROM hours JOIN profile USING (series) WHERE hour_of_day = hour(bucket) AND round(abs(average - typical), 9) > 10
