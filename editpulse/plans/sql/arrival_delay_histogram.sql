-- Delivery delay buckets per channel, all six for every channel.
WITH e AS (SELECT DISTINCT * FROM edit_events WHERE ts_ms IS NOT NULL),
labelled AS (
  SELECT channel, CASE WHEN d < 0 THEN 'future' WHEN d <= 1000 THEN '<=1s' WHEN d <= 10000 THEN '<=10s'
                       WHEN d <= 60000 THEN '<=1m' WHEN d <= 3600000 THEN '<=1h' ELSE '>1h' END AS bucket
  FROM (SELECT channel, epoch_ms(received_at) - ts_ms AS d FROM e)
), grid AS (
  SELECT c.channel, b.bucket
  FROM (SELECT DISTINCT channel FROM e) c
  CROSS JOIN (VALUES ('future'), ('<=1s'), ('<=10s'), ('<=1m'), ('<=1h'), ('>1h')) b(bucket)
)
SELECT g.channel, g.bucket, count(l.channel) AS edits,
       CAST(count(l.channel) AS DOUBLE) / sum(count(l.channel)) OVER (PARTITION BY g.channel) AS share
FROM grid g LEFT JOIN labelled l ON l.channel = g.channel AND l.bucket = g.bucket
GROUP BY g.channel, g.bucket
