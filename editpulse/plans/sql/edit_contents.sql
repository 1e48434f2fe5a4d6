-- One contents record per large-list edit.
SELECT "user", epoch_ms(ts_ms) AS created_at, title, channel, summary AS summaries, diff_url AS url
FROM edit_events WHERE channel IN (SELECT channel FROM channels WHERE large_list)
