-- The 100 users with the most net bytes on the large-list channels.
WITH e AS (
  SELECT DISTINCT * FROM edit_events
  WHERE channel IN (SELECT channel FROM channels WHERE large_list) AND "user" IS NOT NULL
), per_user AS (
  SELECT "user", CAST(sum(byte_diff) AS BIGINT) AS bytes, count(*) AS edits FROM e GROUP BY 1
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY bytes DESC, "user" ASC) AS rank FROM per_user
)
SELECT CAST(rank AS INTEGER) AS rank, "user", bytes, edits FROM ranked WHERE rank <= 100
