WITH grid AS (
  SELECT s::INTEGER AS series, t::BIGINT AS tick, TIMESTAMP '2024-01-01 00:00:00' + t * INTERVAL 5 MINUTE AS ts
  FROM range(1, 4) r1(s), range(0, 105408) r2(t))
SELECT * FROM grid
