SELECT message_id, config_id, text AS stream
FROM feed_messages
JOIN producer_configs USING (config_id)
JOIN json_members ON id = message_id
WHERE (source, level, field, json_type) = ('feed', 'envelope', 'stream', 'string')
  AND list_contains([lower(symbol) || '@aggTrade' FOR symbol IN symbols], text)
