SELECT topic, count(*) AS messages, (sum(count(*)) OVER ())::BIGINT AS total
FROM messages
GROUP BY topic
QUALIFY count(*) / total >= 0.002
