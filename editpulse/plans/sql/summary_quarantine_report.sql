-- Rows of the large-list channels the summary job accepts or sets aside, by reason.
SELECT channel,
       CASE WHEN "user" IS NULL THEN 'no_user' WHEN ts_ms IS NULL THEN 'no_time'
            WHEN ts_ms > epoch_ms(received_at) THEN 'future' ELSE 'accepted' END AS reason,
       count(*) AS "rows"
FROM edit_events WHERE channel IN (SELECT channel FROM channels WHERE large_list)
GROUP BY 1, 2
