-- 60-minute sessions of decoded large-list feed lines, capture time as event time.
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(line, '\[\[(.+?)\]\] (\S*) (\S+) \* (.+?) \* \(([+-]?\d+)\) ?(.*)')
                 THEN regexp_extract(line, '^\[\[(.+?)\]\] (\S*) (\S+) \* (.+?) \* \(([+-]?\d+)\) ?(.*)$', ['title', 'flags', 'url', 'user', 'delta', 'comment']) END AS g
  FROM feed_lines
), outcomes AS (
  SELECT *, TRY_CAST(g.delta AS INTEGER) AS delta,
         CASE WHEN g IS NULL THEN 'no_match'
              WHEN TRY_CAST(g.delta AS INTEGER) IS NULL THEN 'delta_out_of_range'
              ELSE 'ok' END AS outcome
  FROM parsed
), kept AS (
  SELECT * FROM (SELECT seq, ts_ms, channel, g.title AS title, g."user" AS "user", delta AS byte_diff,
       g.comment AS summary, g.url AS diff_url
FROM outcomes WHERE outcome = 'ok') d WHERE channel IN (SELECT channel FROM channels WHERE large_list)
), marked AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms, seq) <= 3600000
                 THEN 0 ELSE 1 END AS opens
  FROM kept
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY "user" ORDER BY ts_ms, seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM marked
)
SELECT "user", epoch_ms(min(ts_ms)) AS start_at, count(*) AS "count", CAST(sum(byte_diff) AS BIGINT) AS bytes,
       epoch_ms(max(ts_ms) + 3600000) AS end_at
FROM numbered GROUP BY "user", session_no
