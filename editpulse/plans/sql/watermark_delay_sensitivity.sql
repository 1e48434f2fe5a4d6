-- Late rows and users at watermark delays of 1, 10 and 60 seconds.
WITH accepted AS (
  SELECT * FROM edit_events
  WHERE channel IN (SELECT channel FROM channels WHERE large_list)
    AND "user" IS NOT NULL AND ts_ms IS NOT NULL AND ts_ms <= epoch_ms(received_at)
), prior AS (
  SELECT seq, "user", ts_ms,
         max(ts_ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM accepted
), delays AS (
  SELECT * FROM (VALUES (1), (10), (60)) t(delay_seconds)
)
SELECT CAST(d.delay_seconds AS INTEGER) AS delay_seconds,
       count(p.seq) AS late_rows, count(DISTINCT p."user") AS late_users
FROM delays d LEFT JOIN prior p
  ON p.m IS NOT NULL AND p.ts_ms + 3600000 <= p.m - d.delay_seconds * 1000
GROUP BY d.delay_seconds
