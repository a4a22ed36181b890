WITH polls AS (
    SELECT DISTINCT * FROM broker_offsets WHERE end_offset >= 0
), messages AS (
    SELECT DISTINCT * EXCLUDE (payload) FROM raw_messages
), figures AS (
    SELECT poll_id, topic, partition_no, polled_at, end_offset,
           coalesce(1 + max(message_offset) FILTER (received_at <= polled_at), 0) AS next_offset,
           count(*) FILTER (produced_at <= polled_at AND received_at > polled_at) AS waiting_messages,
           min(produced_at) FILTER (produced_at <= polled_at AND received_at > polled_at) AS waiting_since
    FROM polls
    LEFT JOIN messages USING (topic, partition_no)
    GROUP BY ALL
)
SELECT poll_id, topic, partition_no, polled_at, end_offset, next_offset,
       greatest(end_offset - next_offset, 0) AS offset_lag,
       waiting_messages,
       coalesce((epoch_us(polled_at) - epoch_us(waiting_since)) / 1000, 0) AS lag_ms
FROM figures
