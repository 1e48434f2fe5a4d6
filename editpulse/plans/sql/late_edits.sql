-- Accepted edits whose 60-minute window closed under a 1-second watermark before they arrived.
WITH accepted AS (
  SELECT * FROM edit_events
  WHERE channel IN (SELECT channel FROM channels WHERE large_list)
    AND "user" IS NOT NULL AND ts_ms IS NOT NULL AND ts_ms <= epoch_ms(received_at)
), prior AS (
  SELECT seq, "user", ts_ms,
         max(ts_ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM accepted
)
SELECT seq, "user", epoch_ms(ts_ms) AS event_time, epoch_ms(m - 1000) AS watermark,
       (m - 1000) - ts_ms AS behind_ms
FROM prior WHERE m IS NOT NULL AND ts_ms + 3600000 <= m - 1000
