-- Rows per channel and first defect; one copy of a valid seq is ok, the rest repeat.
WITH r AS (
  SELECT channel,
         CASE WHEN "user" IS NULL THEN 'no_user'
              WHEN ts_ms IS NULL THEN 'no_time'
              WHEN channel NOT IN (SELECT channel FROM channels) THEN 'unknown_channel'
              WHEN ts_ms > epoch_ms(received_at) THEN 'future' END AS base,
         row_number() OVER (PARTITION BY seq) AS copy_no
  FROM edit_events
)
SELECT channel, coalesce(base, CASE WHEN copy_no = 1 THEN 'ok' ELSE 'repeat' END) AS reason, count(*) AS "rows"
FROM r GROUP BY 1, 2
