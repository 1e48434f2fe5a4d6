-- Edits of the en and ko channels, copies kept.
SELECT * FROM edit_events WHERE channel IN ('#en.wikipedia', '#ko.wikipedia')
