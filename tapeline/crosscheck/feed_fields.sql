-- For each message and required key: the type wanted, the type sent and the value.
SELECT f.message_id, f.received_at, k.place, k.field, k.wanted, m.json_type, m.text
FROM feed_messages f
CROSS JOIN (
    VALUES (1, 's', 'string'), (2, 'a', 'integer'), (3, 'p', 'string'), (4, 'q', 'string'),
        (5, 'f', 'integer'), (6, 'l', 'integer'), (7, 'T', 'integer'), (8, 'm', 'boolean')
) k(place, field, wanted)
LEFT JOIN json_members m
    ON m.source = 'feed' AND m.id = f.message_id AND m.level = 'data' AND m.field = k.field
