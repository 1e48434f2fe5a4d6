-- Typed edits from feed lines that match the grammar with a 32-bit delta.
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
)
SELECT seq, ts_ms, channel, g.title AS title, g."user" AS "user", delta AS byte_diff,
       g.comment AS summary, g.url AS diff_url
FROM outcomes WHERE outcome = 'ok'
