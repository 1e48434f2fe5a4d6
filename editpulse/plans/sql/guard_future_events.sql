-- Accepted edits and the quarantine reason of the others.
SELECT seq, "user", ts_ms,
       coalesce(ts_ms <= epoch_ms(received_at), false) AS accepted,
       CASE WHEN ts_ms IS NULL THEN 'no_time' WHEN ts_ms > epoch_ms(received_at) THEN 'future' END AS reason
FROM edit_events
