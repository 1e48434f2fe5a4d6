-- Offsets missing between the first and last offset read back, per topic partition.
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS distinct_offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM topic_records GROUP BY topic, "partition"
