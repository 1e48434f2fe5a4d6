-- Each user's large-list edit with the largest seq.
SELECT DISTINCT ON ("user") "user", seq, epoch_ms(ts_ms) AS created_at, title, channel,
       summary AS summaries, diff_url AS url
FROM edit_events WHERE channel IN (SELECT channel FROM channels WHERE large_list) AND "user" IS NOT NULL
ORDER BY "user", seq DESC
