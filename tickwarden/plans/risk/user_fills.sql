-- Each valid fill with the user of its order's first event.
SELECT f.*, o.user_id
FROM $valid_fills f
JOIN (SELECT DISTINCT ON (order_id) * FROM user_orders ORDER BY order_id, event_time, event_id) o USING (order_id)
