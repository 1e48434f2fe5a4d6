-- Summary messages of accepted sessions and contents messages of every large-list edit.
WITH kept AS (
  SELECT * FROM edit_events WHERE channel IN (SELECT channel FROM channels WHERE large_list)
), accepted AS (
  SELECT * FROM kept WHERE "user" IS NOT NULL AND ts_ms IS NOT NULL AND ts_ms <= epoch_ms(received_at)
), marked AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms, seq) <= 3600000
                 THEN 0 ELSE 1 END AS opens
  FROM accepted
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY "user" ORDER BY ts_ms, seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM marked
), sessions AS (
  SELECT "user", min(ts_ms) AS start_ms, max(ts_ms) AS last_ms, count(*) AS n,
         CAST(sum(byte_diff) AS BIGINT) AS bytes, arg_max(ts_ms, seq) AS last_seq_ms
  FROM numbered GROUP BY "user", session_no
)
SELECT 'edits-summary' AS topic,
       json_object('user', "user", 'start_at', strftime(epoch_ms(start_ms), '%Y-%m-%dT%H:%M:%SZ'),
                   'count', n, 'bytes', bytes)::VARCHAR AS value,
       epoch_ms(last_ms + 3600000 - 1) AS record_time
FROM sessions
UNION ALL
SELECT 'edits-contents' AS topic,
       json_object('user', "user", 'created_at', strftime(epoch_ms(ts_ms), '%Y-%m-%dT%H:%M:%SZ'),
                   'title', title, 'channel', channel, 'summaries', summary, 'url', diff_url)::VARCHAR AS value,
       epoch_ms(ts_ms) AS record_time
FROM kept
