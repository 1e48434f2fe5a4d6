-- One row per seq; copies are identical.
SELECT DISTINCT * FROM edit_events
