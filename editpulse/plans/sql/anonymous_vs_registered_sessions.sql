-- Sessions of address editors (ipv4, ipv6) versus registered accounts.
WITH kept AS (
  SELECT DISTINCT * FROM edit_events
  WHERE channel IN (SELECT channel FROM channels WHERE large_list)
    AND "user" IS NOT NULL AND ts_ms IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms, seq) <= 3600000
                 THEN 0 ELSE 1 END AS opens
  FROM kept
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY "user" ORDER BY ts_ms, seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM marked
), sessions AS (
  SELECT "user", session_no, min(ts_ms) AS start_ms, max(ts_ms) AS last_ms, count(*) AS "count",
         CAST(sum(byte_diff) AS BIGINT) AS bytes, arg_max(ts_ms, seq) AS last_seq_ms,
         list_sort(list(DISTINCT channel)) AS channels
  FROM numbered GROUP BY "user", session_no
), kinds AS (
  SELECT *, CASE
      WHEN regexp_full_match("user", '(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}') THEN 'ipv4'
      WHEN contains("user", ':') AND regexp_full_match("user", '[0-9A-Fa-f:]+') THEN 'ipv6'
      ELSE 'registered' END AS kind
  FROM sessions
)
SELECT kind, count(DISTINCT "user") AS users, count(*) AS sessions, CAST(sum("count") AS BIGINT) AS edits,
       CAST(sum(bytes) AS BIGINT) AS bytes
FROM kinds GROUP BY kind
