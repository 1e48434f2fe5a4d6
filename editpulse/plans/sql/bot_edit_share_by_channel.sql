-- Share of bot-flagged edits per channel, copies removed.
SELECT channel, count(*) AS edits, count(*) FILTER (WHERE is_bot) AS bot_edits,
       CAST(count(*) FILTER (WHERE is_bot) AS DOUBLE) / count(*) AS bot_share
FROM (SELECT DISTINCT * FROM edit_events) e GROUP BY channel
