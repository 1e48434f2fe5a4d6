-- All edits of the large-list channels, copies kept.
SELECT * FROM edit_events WHERE channel IN (SELECT channel FROM channels WHERE large_list)
