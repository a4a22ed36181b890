SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY produced_at DESC, message_id DESC)::INT AS recency,
       message_id, produced_at, payload
FROM (SELECT DISTINCT * FROM raw_messages)
QUALIFY recency <= 10
