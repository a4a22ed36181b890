SELECT *,
       count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE 59999999 PRECEDING) AS recent_orders
FROM (SELECT DISTINCT event_id, user_id, order_id, event_time FROM user_orders WHERE status = 'NEW')
QUALIFY recent_orders > 10
