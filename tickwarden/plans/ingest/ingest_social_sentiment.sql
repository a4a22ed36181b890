WITH posts AS (
    SELECT message_id, sent, sent ->> 'event_time' AS stamp,
           CASE (sent -> 'sentiment_label')::VARCHAR
               WHEN '"NEG"' THEN -1 WHEN '"NEU"' THEN 0 WHEN '"POS"' THEN 1
               WHEN '-1' THEN -1 WHEN '0' THEN 0 WHEN '1' THEN 1
           END AS label_code
    FROM $parsed_messages
    WHERE topic = 'social_processed'
      AND json_type(sent) = 'OBJECT'
      AND coalesce(json_type(sent, 'sentiment_score'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
      AND coalesce(json_type(sent, 'buzz'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
)
SELECT message_id,
       coalesce(sent ->> 'source', '') AS source,
       coalesce(sent ->> 'token_symbol', '') AS token_symbol,
       CASE WHEN json_type(sent, 'event_time') IN ('BIGINT', 'UBIGINT') THEN to_timestamp(stamp::BIGINT)
            ELSE try_strptime(stamp, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END AS event_time,
       coalesce(sent ->> 'text', '') AS text,
       try_cast(coalesce(sent ->> 'sentiment_score', '0') AS FLOAT) + 0 AS sentiment_score,
       ['NEG', 'NEU', 'POS'][label_code + 2] AS sentiment_label,
       label_code,
       try_cast(coalesce(sent ->> 'buzz', '0') AS INT) AS buzz
FROM posts
WHERE event_time IS NOT NULL AND label_code IS NOT NULL AND buzz IS NOT NULL
