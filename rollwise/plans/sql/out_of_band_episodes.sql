WITH times AS (
    SELECT server_id AS series, sampletime AS ts, bool_or(samplevalue < 30 OR samplevalue > 50) AS holds,
           min(samplevalue) AS lowest, max(samplevalue) AS highest
    FROM qos_samples WHERE server_id IS NOT NULL AND sampletime IS NOT NULL AND samplevalue IS NOT NULL
    GROUP BY server_id, sampletime
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY ts) - row_number() OVER (PARTITION BY series, holds ORDER BY ts) AS episode
    FROM times
)
SELECT series, min(ts) AS start_ts, max(ts) AS end_ts, count(*)::BIGINT AS readings, min(lowest) AS minimum, max(highest) AS maximum
FROM numbered WHERE holds GROUP BY series, episode
