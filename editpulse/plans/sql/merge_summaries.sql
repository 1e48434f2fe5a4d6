-- Backfill pieces of one user and gap merged where they overlap or touch.
WITH d AS (
  SELECT DISTINCT * FROM session_parts
), o AS (
  SELECT *, max(end_at) OVER (PARTITION BY "user", gap_minutes ORDER BY start_at, end_at
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM d
), g AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR start_at > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY "user", gap_minutes ORDER BY start_at, end_at
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM o
), merged AS (
  SELECT "user", gap_minutes, min(start_at) AS start_at, max(end_at) AS end_at,
         CAST(sum("count") AS BIGINT) AS "count", CAST(sum(bytes) AS BIGINT) AS bytes, count(*) AS parts
  FROM g GROUP BY "user", gap_minutes, grp
)
SELECT * FROM merged
