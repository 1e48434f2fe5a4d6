-- Edits per feed flag and channel, copies removed.
SELECT channel, count(*) AS edits,
       count(*) FILTER (WHERE is_minor) AS minor, count(*) FILTER (WHERE is_new) AS new_pages,
       count(*) FILTER (WHERE is_unpatrolled) AS unpatrolled, count(*) FILTER (WHERE is_bot) AS bot,
       count(*) FILTER (WHERE is_special) AS special, count(*) FILTER (WHERE is_talk) AS talk
FROM (SELECT DISTINCT * FROM edit_events) e GROUP BY channel
