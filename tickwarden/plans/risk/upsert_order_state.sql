SELECT order_id, user_id, symbol, side, quantity, filled_quantity, status,
       min(event_time) OVER (PARTITION BY order_id) AS created_at,
       event_time AS updated_at,
       count(*) OVER (PARTITION BY order_id) AS event_count,
       coalesce(status IN ('NEW', 'PARTIALLY_FILLED'), false) AS is_open
FROM (SELECT DISTINCT * FROM user_orders)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) = 1
