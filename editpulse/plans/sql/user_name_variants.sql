-- Folded user names shared by two or more exact names.
WITH per_user AS (
  SELECT "user", count(*) AS n FROM edit_events WHERE "user" IS NOT NULL GROUP BY 1
), folded AS (
  SELECT *, lower(trim("user", ' ' || chr(9) || chr(10) || chr(13))) AS folded FROM per_user
)
SELECT folded, list_sort(list("user")) AS variants, CAST(sum(n) AS BIGINT) AS "rows"
FROM folded GROUP BY folded HAVING count(*) >= 2
