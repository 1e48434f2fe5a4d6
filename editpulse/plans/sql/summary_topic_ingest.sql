-- Distinct summary messages that parse, with delivery counts.
WITH d AS (
  SELECT value, count(*) AS deliveries, min(record_ts) AS first_record_ts
  FROM topic_records WHERE topic = 'edits-summary' AND value IS NOT NULL GROUP BY value
), p AS (
  SELECT * FROM d
  WHERE (CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)
    AND json_type(CASE WHEN json_valid(value) THEN value END, '$.user') = 'VARCHAR'
    AND regexp_matches(json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.start_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
    AND json_type(CASE WHEN json_valid(value) THEN value END, '$.count') IN ('BIGINT', 'UBIGINT')
    AND json_type(CASE WHEN json_valid(value) THEN value END, '$.bytes') IN ('BIGINT', 'UBIGINT')
)
SELECT value, json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.user') AS "user",
       strptime(json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.start_at'), '%Y-%m-%dT%H:%M:%SZ') AS start_at,
       CAST(json_extract(CASE WHEN json_valid(value) THEN value END, '$.count') AS BIGINT) AS "count",
       CAST(json_extract(CASE WHEN json_valid(value) THEN value END, '$.bytes') AS BIGINT) AS bytes,
       deliveries, first_record_ts
FROM p
