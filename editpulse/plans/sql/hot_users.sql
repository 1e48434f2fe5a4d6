-- Users with at least 1% of kept edits, copies included.
WITH kept AS (
  SELECT * FROM edit_events
  WHERE channel IN (SELECT channel FROM channels WHERE large_list)
    AND "user" IS NOT NULL AND ts_ms IS NOT NULL
), per_user AS (
  SELECT "user", count(*) AS edits, count(DISTINCT CAST(epoch_ms(ts_ms) AS DATE)) AS active_days
  FROM kept GROUP BY 1
)
SELECT "user", edits, CAST(edits AS DOUBLE) / (SELECT count(*) FROM kept) AS share, active_days
FROM per_user WHERE CAST(edits AS DOUBLE) / (SELECT count(*) FROM kept) >= 0.01
