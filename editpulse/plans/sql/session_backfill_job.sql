-- Sessions of accepted large-list edits with their start date.
WITH kept AS (
  SELECT * FROM edit_events WHERE channel IN (SELECT channel FROM channels WHERE large_list)
), accepted AS (
  SELECT * FROM kept WHERE "user" IS NOT NULL AND ts_ms IS NOT NULL AND ts_ms <= epoch_ms(received_at)
), marked AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms, seq) <= 3600000
                 THEN 0 ELSE 1 END AS opens
  FROM accepted
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY "user" ORDER BY ts_ms, seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM marked
), sessions AS (
  SELECT "user", min(ts_ms) AS start_ms, max(ts_ms) AS last_ms, count(*) AS n,
         CAST(sum(byte_diff) AS BIGINT) AS bytes, arg_max(ts_ms, seq) AS last_seq_ms
  FROM numbered GROUP BY "user", session_no
)
SELECT "user", epoch_ms(start_ms) AS start_at, n AS "count", bytes, epoch_ms(last_ms + 3600000) AS end_at,
       CAST(epoch_ms(start_ms) AS DATE) AS start_date
FROM sessions
