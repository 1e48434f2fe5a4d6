-- Every edit with its event time.
SELECT *, epoch_ms(ts_ms) AS event_time FROM edit_events
