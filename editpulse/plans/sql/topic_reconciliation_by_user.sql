-- Edits announced by summary messages against contents messages, per user.
WITH d AS (
  SELECT DISTINCT topic, value FROM topic_records
  WHERE topic IN ('edits-summary', 'edits-contents') AND value IS NOT NULL
), ok AS (
  SELECT * FROM d
  WHERE (CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END) AND json_type(CASE WHEN json_valid(value) THEN value END, '$.user') = 'VARCHAR'
    AND (topic = 'edits-contents' OR json_type(CASE WHEN json_valid(value) THEN value END, '$.count') IN ('BIGINT', 'UBIGINT'))
)
SELECT json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.user') AS "user",
       CAST(coalesce(sum(CAST(json_extract(CASE WHEN json_valid(value) THEN value END, '$.count') AS BIGINT)) FILTER (WHERE topic = 'edits-summary'), 0) AS BIGINT) AS summary_edits,
       count(*) FILTER (WHERE topic = 'edits-contents') AS contents_messages,
       CAST(coalesce(sum(CAST(json_extract(CASE WHEN json_valid(value) THEN value END, '$.count') AS BIGINT)) FILTER (WHERE topic = 'edits-summary'), 0) AS BIGINT)
         - count(*) FILTER (WHERE topic = 'edits-contents') AS difference
FROM ok GROUP BY 1
