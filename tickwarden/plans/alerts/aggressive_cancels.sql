SELECT user_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       count(DISTINCT order_id) FILTER (topic = 'futures.order.create.event') AS created,
       count(DISTINCT order_id) FILTER (topic = 'futures.order.cancel.event') AS canceled,
       canceled / nullif(created, 0) AS cancel_ratio
FROM $ingest_order_events
WHERE order_id != ''
GROUP BY 1, 2
HAVING canceled >= 5 AND 4 * canceled >= 3 * created
