-- Session counts at gaps of 5, 15, 30, 60 and 120 minutes.
WITH kept AS (
  SELECT DISTINCT * FROM edit_events
  WHERE channel IN (SELECT channel FROM channels WHERE large_list)
    AND "user" IS NOT NULL AND ts_ms IS NOT NULL
), steps AS (
  SELECT "user", ts_ms, seq, ts_ms - lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms, seq) AS step
  FROM kept
), gaps AS (
  SELECT * FROM (VALUES (5), (15), (30), (60), (120)) t(gap_minutes)
), marked AS (
  SELECT g.gap_minutes, s.*,
         CASE WHEN s.step IS NULL OR s.step > g.gap_minutes * 60000 THEN 1 ELSE 0 END AS opens
  FROM steps s CROSS JOIN gaps g
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY gap_minutes, "user" ORDER BY ts_ms, seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM marked
), sessions AS (
  SELECT gap_minutes, "user", session_no, count(*) AS c FROM numbered GROUP BY 1, 2, 3
)
SELECT CAST(gap_minutes AS INTEGER) AS gap_minutes, count(*) AS sessions,
       count(*) FILTER (WHERE c = 1) AS single_edit_sessions,
       CAST(sum(c) AS DOUBLE) / count(*) AS mean_edits
FROM sessions GROUP BY 1
