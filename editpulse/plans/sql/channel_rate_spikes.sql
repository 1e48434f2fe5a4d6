-- Channel hours far above the mean of the 24 hours before them.
WITH e AS (
  SELECT DISTINCT * FROM edit_events WHERE ts_ms IS NOT NULL AND ts_ms <= epoch_ms(received_at)
), counts AS (
  SELECT channel, (ts_ms // 3600000) * 3600000 AS h, count(*) AS edits FROM e GROUP BY 1, 2
), spans AS (
  SELECT channel, min(h) AS lo, max(h) AS hi FROM counts GROUP BY 1
), hours AS (
  SELECT channel, unnest(range(lo, hi + 1, 3600000)) AS h FROM spans
), filled AS (
  SELECT hours.channel, hours.h, coalesce(counts.edits, 0) AS edits
  FROM hours LEFT JOIN counts ON counts.channel = hours.channel AND counts.h = hours.h
), scored AS (
  SELECT *, count(*) OVER w AS n, avg(edits) OVER w AS m, stddev_pop(edits) OVER w AS sd
  FROM filled
  WINDOW w AS (PARTITION BY channel ORDER BY h ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT channel, epoch_ms(h) AS hour, edits, m AS baseline_mean, sd AS baseline_sd
FROM scored WHERE n = 24 AND edits > m + 3 * sd AND edits >= 10
