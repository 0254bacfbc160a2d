WITH grid AS (
  SELECT s::INTEGER AS series, t::BIGINT AS tick, TIMESTAMP '2024-01-01 00:00:00' + t * INTERVAL 5 MINUTE AS ts
  FROM range(1, 4) r1(s), range(0, 105408) r2(t)),
drawn AS (
  SELECT series, tick, ts, md5('42:' || series || ':' || tick) AS h FROM grid),
gen AS (
  SELECT series, ts,
    (CASE WHEN ('0x' || substr(h, 1, 8))::UBIGINT / 4294967296.0 <= 0.8
          THEN 30 + ('0x' || substr(h, 9, 8))::UBIGINT % 21
          ELSE ('0x' || substr(h, 9, 8))::UBIGINT % 101 END)::INTEGER AS value
  FROM drawn),
stats AS (
  SELECT count(*) AS n_rows, count(value) AS nv, sum(value::HUGEINT) AS s, sum(value::HUGEINT * value) AS q
  FROM gen  ),
scoring AS (
  SELECT s::DOUBLE / nv AS mean, sqrt((nv * q - s * s)::DOUBLE) / nv AS sd
  FROM stats WHERE nv > 1 AND nv * q - s * s > 0 AND nv = n_rows),
scored AS (
  SELECT x.series, x.ts, x.value, (x.value::DOUBLE - g.mean) / g.sd AS z_score
  FROM gen x LEFT JOIN scoring g ON TRUE),
flagged AS (SELECT * FROM scored WHERE round(abs(z_score), 9) > 2),
cleaned AS (
  SELECT x.* FROM gen x
  WHERE NOT EXISTS (SELECT 1 FROM flagged f WHERE f.series = x.series AND f.ts = x.ts))
SELECT series, date_trunc('hour', ts) AS bucket, min(value) AS minimum, max(value) AS maximum,
  CASE WHEN count(value) > 0 THEN sum(value)::DOUBLE / count(value) END AS average,
  sum(value)::BIGINT AS total, count(value)::BIGINT AS n
FROM cleaned WHERE series IS NOT NULL AND ts IS NOT NULL GROUP BY series, date_trunc('hour', ts)
