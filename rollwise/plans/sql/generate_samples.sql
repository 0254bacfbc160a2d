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
  FROM drawn)
SELECT * FROM gen
