-- Distinct contents messages that parse, with delivery counts.
WITH d AS (
  SELECT value, count(*) AS deliveries, min(record_ts) AS first_record_ts
  FROM topic_records WHERE topic = 'edits-contents' AND value IS NOT NULL GROUP BY value
), p AS (
  SELECT * FROM d
  WHERE (CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)
    AND json_type(CASE WHEN json_valid(value) THEN value END, '$.user') = 'VARCHAR'
    AND regexp_matches(json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.created_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
    AND coalesce(json_type(CASE WHEN json_valid(value) THEN value END, '$.title'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(CASE WHEN json_valid(value) THEN value END, '$.channel'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(CASE WHEN json_valid(value) THEN value END, '$.summaries'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(CASE WHEN json_valid(value) THEN value END, '$.url'), 'NULL') IN ('VARCHAR', 'NULL')
)
SELECT value, json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.user') AS "user",
       strptime(json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.created_at'), '%Y-%m-%dT%H:%M:%SZ') AS created_at,
       json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.title') AS title, json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.channel') AS channel,
       json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.summaries') AS summaries, json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.url') AS url,
       deliveries, first_record_ts
FROM p
