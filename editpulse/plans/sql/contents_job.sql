-- The contents stream emits one message per large-list edit, late rows kept.
SELECT json_object('user', "user",
                   'created_at', strftime(epoch_ms(ts_ms), '%Y-%m-%dT%H:%M:%SZ'),
                   'title', title, 'channel', channel, 'summaries', summary, 'url', diff_url)::VARCHAR AS value,
       epoch_ms(ts_ms) AS record_time
FROM edit_events WHERE channel IN (SELECT channel FROM channels WHERE large_list)
