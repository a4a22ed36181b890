SELECT topic, partition_no,
       lag(message_offset) OVER (PARTITION BY topic, partition_no ORDER BY message_offset) + 1 AS first_missing,
       message_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_count,
       min(produced_at) AS resumed_at
FROM raw_messages
GROUP BY topic, partition_no, message_offset
QUALIFY missing_count > 0
