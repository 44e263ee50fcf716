WITH valid AS (
    SELECT subscription_id, string_split(topic_filter, '/') AS wanted
    FROM subscriptions
    WHERE topic_filter <> '' AND NOT regexp_matches(topic_filter, '(?s)#.|[^/][+#]|\+[^/]')
), published AS (
    SELECT seq, topic, string_split(topic, '/') AS levels FROM messages
)
SELECT subscription_id, seq, topic
FROM published JOIN valid
    ON if(wanted[-1] = '#', len(levels) >= len(wanted) - 1, len(levels) = len(wanted))
WHERE list_bool_and([level IN ('+', '#') OR level = levels[n] FOR level, n IN wanted])
    AND NOT (wanted[1] IN ('+', '#') AND starts_with(topic, '$'))
