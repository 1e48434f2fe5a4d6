-- Users per UTC day of their first edit that is not future-dated.
WITH kept AS (
  SELECT * FROM edit_events
  WHERE channel IN (SELECT channel FROM channels WHERE large_list)
    AND "user" IS NOT NULL AND ts_ms IS NOT NULL
), firsts AS (
  SELECT "user", min(ts_ms) AS t FROM kept WHERE ts_ms <= epoch_ms(received_at) GROUP BY 1
)
SELECT CAST(epoch_ms(t) AS DATE) AS day, count(*) AS new_users FROM firsts GROUP BY 1
