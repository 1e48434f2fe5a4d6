-- Channel name of each language code and whether the lookup agrees.
SELECT code, '#' || code || '.wikipedia' AS channel_name, ('#' || code || '.wikipedia') = channel AS matches
FROM channels
