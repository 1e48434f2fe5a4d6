-- 5-minute sessions over the en and ko channels, copies counted.
WITH kept AS (
  SELECT * FROM edit_events
  WHERE channel IN ('#en.wikipedia', '#ko.wikipedia') AND "user" IS NOT NULL AND ts_ms IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms, seq) <= 300000
                 THEN 0 ELSE 1 END AS opens
  FROM kept
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY "user" ORDER BY ts_ms, seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM marked
), sessions AS (
  SELECT "user", session_no, min(ts_ms) AS start_ms, max(ts_ms) AS last_ms, count(*) AS "count",
         CAST(sum(byte_diff) AS BIGINT) AS bytes, arg_max(ts_ms, seq) AS last_seq_ms,
         list_sort(list(DISTINCT channel)) AS channels
  FROM numbered GROUP BY "user", session_no
)
SELECT "user", epoch_ms(start_ms) AS start_at, "count", bytes, epoch_ms(last_ms + 300000) AS end_at
FROM sessions
