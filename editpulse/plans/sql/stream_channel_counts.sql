-- Edits and net bytes per channel over the whole feed, copies and keyless rows included.
SELECT channel, count(*) AS edits, CAST(sum(byte_diff) AS BIGINT) AS bytes FROM edit_events GROUP BY channel
