-- Edits, editors and bytes per channel and UTC day, copies removed.
SELECT channel, CAST(epoch_ms(ts_ms) AS DATE) AS day, count(*) AS edits, count(DISTINCT "user") AS users,
       CAST(sum(byte_diff) AS BIGINT) AS bytes
FROM (SELECT DISTINCT * FROM edit_events) e WHERE ts_ms IS NOT NULL GROUP BY 1, 2
