SELECT user_id, date_trunc('minute', event_time) AS window_start, count(DISTINCT event_id) AS events
FROM user_orders
WHERE status = 'NEW'
GROUP BY ALL
HAVING count(DISTINCT event_id) > 10
