WITH placed AS (
    SELECT DISTINCT ON (order_id) * FROM user_orders WHERE status = 'NEW' ORDER BY order_id, event_time, event_id
), canceled AS (
    SELECT order_id, min(event_time) AS canceled_at FROM user_orders WHERE status = 'CANCELED' GROUP BY ALL
)
SELECT o.order_id, o.user_id, o.symbol, o.side, o.quantity, o.event_time AS placed_at, canceled_at,
       f.event_id AS fill_event_id, f.quantity AS fill_quantity
FROM placed o
JOIN canceled c ON c.order_id = o.order_id AND canceled_at <= o.event_time + INTERVAL 60 SECOND
JOIN $user_fills f ON f.user_id = o.user_id AND f.symbol = o.symbol AND f.side != o.side
WHERE o.side IN ('BUY', 'SELL')
  AND isfinite(o.quantity)
  AND f.event_time BETWEEN o.event_time AND canceled_at
  AND o.order_id NOT IN (SELECT order_id FROM user_orders WHERE isfinite(filled_quantity) AND filled_quantity > 0)
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY f.quantity, f.event_id) = 1
    AND o.quantity >= 2 * f.quantity
