-- Summary messages with count 1 and the last-arrived edit's time as start.
WITH kept AS (
  SELECT * FROM edit_events WHERE channel IN (SELECT channel FROM channels WHERE large_list) AND "user" IS NOT NULL AND ts_ms IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms, seq) <= 3600000
                 THEN 0 ELSE 1 END AS opens
  FROM kept
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY "user" ORDER BY ts_ms, seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM marked
), sessions AS (
  SELECT "user", min(ts_ms) AS start_ms, max(ts_ms) AS last_ms, count(*) AS n,
         CAST(sum(byte_diff) AS BIGINT) AS bytes, arg_max(ts_ms, seq) AS last_seq_ms
  FROM numbered GROUP BY "user", session_no
)
SELECT "user", epoch_ms(last_ms + 3600000) AS end_at,
       json_object('user', "user", 'start_at', strftime(epoch_ms(last_seq_ms), '%Y-%m-%dT%H:%M:%SZ'),
                   'count', 1, 'bytes', bytes)::VARCHAR AS value
FROM sessions
