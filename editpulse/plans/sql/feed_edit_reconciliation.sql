-- Decodable feed lines against stored edits, per channel and UTC day.
WITH lines AS (
  SELECT channel, CAST(epoch_ms(ts_ms) AS DATE) AS day, count(*) AS feed_edits
  FROM feed_lines
  WHERE regexp_full_match(line, '\[\[(.+?)\]\] (\S*) (\S+) \* (.+?) \* \(([+-]?\d+)\) ?(.*)')
    AND TRY_CAST(regexp_extract(line, '^\[\[(.+?)\]\] (\S*) (\S+) \* (.+?) \* \(([+-]?\d+)\) ?(.*)$', 5) AS INTEGER) IS NOT NULL
  GROUP BY 1, 2
), stored AS (
  SELECT channel, CAST(received_at AS DATE) AS day, count(*) AS stored_edits
  FROM (SELECT DISTINCT seq, channel, received_at FROM edit_events)
  GROUP BY 1, 2
)
SELECT coalesce(l.channel, s.channel) AS channel, coalesce(l.day, s.day) AS day,
       coalesce(l.feed_edits, 0) AS feed_edits, coalesce(s.stored_edits, 0) AS stored_edits,
       coalesce(l.feed_edits, 0) - coalesce(s.stored_edits, 0) AS difference
FROM lines l FULL OUTER JOIN stored s ON l.channel = s.channel AND l.day = s.day
