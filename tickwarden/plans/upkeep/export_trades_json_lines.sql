SELECT event_id, strftime(event_time, '%Y%m') AS event_month,
       (row_number() OVER (PARTITION BY symbol, event_month ORDER BY event_time, event_id) - 1) // 1000 AS batch_no,
       * EXCLUDE (event_id, received_at)
FROM (SELECT DISTINCT * FROM trades)
