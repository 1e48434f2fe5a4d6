-- 60-minute sessions over the large-list channels, copies counted, future dates kept.
WITH kept AS (
  SELECT seq, ts_ms, "user", byte_diff
  FROM edit_events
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
)
SELECT "user",
       epoch_ms(min(ts_ms)) AS start_at,
       count(*) AS "count",
       CAST(sum(byte_diff) AS BIGINT) AS bytes,
       epoch_ms(max(ts_ms) + 3600000) AS end_at
FROM numbered
GROUP BY "user", session_no
