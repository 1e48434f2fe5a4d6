-- Delivery quality per topic partition.
SELECT topic, "partition", count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(DISTINCT value) AS distinct_values,
       count(*) - count(*) FILTER (WHERE value IS NULL) - count(DISTINCT value) AS repeats,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT (CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)) AS broken,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM topic_records GROUP BY topic, "partition"
