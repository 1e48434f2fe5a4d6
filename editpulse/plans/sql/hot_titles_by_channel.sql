-- Ten most edited titles per channel, copies removed.
WITH t AS (
  SELECT channel, title, count(*) AS edits, count(DISTINCT "user") AS editors FROM (SELECT DISTINCT * FROM edit_events) e GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY channel ORDER BY edits DESC, title ASC) AS rank FROM t
)
SELECT channel, CAST(rank AS INTEGER) AS rank, title, edits, editors FROM ranked WHERE rank <= 10
