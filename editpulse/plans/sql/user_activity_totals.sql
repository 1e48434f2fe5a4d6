-- Lifetime activity per user over the large-list channels, copies removed.
WITH kept AS (
  SELECT DISTINCT * FROM edit_events
  WHERE channel IN (SELECT channel FROM channels WHERE large_list)
    AND "user" IS NOT NULL AND ts_ms IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms, seq) <= 3600000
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
), per_user AS (
  SELECT "user", count(*) AS edits, CAST(sum(byte_diff) AS BIGINT) AS bytes,
         epoch_ms(min(ts_ms)) AS first_edit, epoch_ms(max(ts_ms)) AS last_edit,
         count(DISTINCT channel) AS channels
  FROM kept GROUP BY "user"
), session_counts AS (
  SELECT "user", count(*) AS sessions FROM sessions GROUP BY "user"
)
SELECT p."user", s.sessions, p.edits, p.bytes, p.first_edit, p.last_edit, p.channels
FROM per_user p JOIN session_counts s USING ("user")
