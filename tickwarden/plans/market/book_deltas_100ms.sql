SELECT symbol, time_bucket(INTERVAL 100 MILLISECOND, event_time) AS window_start, side, price,
       last(qty ORDER BY step, list_no) AS qty,
       count(*) AS changes
FROM $level_changes
WHERE update_type = 'delta'
GROUP BY ALL
