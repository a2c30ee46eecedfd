-- The folder spelling of each symbol in the feed or the topic.
SELECT
    symbol,
    if(symbol = '', '__HIVE_DEFAULT_PARTITION__', array_to_string([
        CASE
            WHEN ord(c) < 32 OR ord(c) = 127 OR contains('"#%''*/:=?[\]^{', c)
                THEN printf('%%%02X', ord(c))
            ELSE c
        END
        FOR c IN regexp_extract_all(symbol, '(?s).')
    ], '')) AS spelled
FROM (SELECT symbol FROM feed_trades UNION SELECT symbol FROM topic_trades)
