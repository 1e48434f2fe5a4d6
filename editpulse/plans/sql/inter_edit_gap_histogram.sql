-- Gaps between a user's consecutive edits, in eight buckets.
WITH kept AS (
  SELECT DISTINCT * FROM edit_events
  WHERE channel IN (SELECT channel FROM channels WHERE large_list)
    AND "user" IS NOT NULL AND ts_ms IS NOT NULL
), gaps AS (
  SELECT ts_ms - lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms, seq) AS gap FROM kept
), labelled AS (
  SELECT CASE WHEN gap <= 60000 THEN '<=1m' WHEN gap <= 300000 THEN '<=5m' WHEN gap <= 900000 THEN '<=15m'
              WHEN gap <= 1800000 THEN '<=30m' WHEN gap <= 3600000 THEN '<=60m'
              WHEN gap <= 10800000 THEN '<=3h' WHEN gap <= 86400000 THEN '<=24h' ELSE '>24h' END AS bucket
  FROM gaps WHERE gap IS NOT NULL
), buckets AS (
  SELECT * FROM (VALUES ('<=1m'), ('<=5m'), ('<=15m'), ('<=30m'), ('<=60m'), ('<=3h'), ('<=24h'), ('>24h')) t(bucket)
)
SELECT b.bucket, count(l.bucket) AS gaps,
       coalesce(CAST(count(l.bucket) AS DOUBLE) / nullif(sum(count(l.bucket)) OVER (), 0), 0.0) AS share
FROM buckets b LEFT JOIN labelled l ON l.bucket = b.bucket GROUP BY b.bucket
