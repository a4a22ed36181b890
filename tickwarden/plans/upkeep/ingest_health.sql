WITH messages AS (
    SELECT *, count(*) AS deliveries, (epoch_us(received_at) - epoch_us(produced_at)) / 1000 AS lag_ms
    FROM raw_messages
    GROUP BY ALL
)
SELECT topic, date_trunc('hour', received_at) AS window_start,
       count(*) AS messages,
       sum(deliveries - 1)::BIGINT AS redelivered,
       count(*) FILTER (coalesce(json_type(try_cast(payload AS JSON)), '') NOT IN ('OBJECT', 'ARRAY')) AS malformed,
       sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes,
       avg(lag_ms) AS mean_lag_ms,
       max(lag_ms) AS max_lag_ms,
       count(*) FILTER (lag_ms > 60000) AS late_messages
FROM messages
GROUP BY ALL
