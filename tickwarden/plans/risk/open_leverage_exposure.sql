WITH events AS MATERIALIZED (SELECT * FROM $ingest_order_events WHERE order_id != ''),
open AS (
    SELECT DISTINCT ON (order_id) * FROM events
    WHERE order_id NOT IN (SELECT order_id FROM events WHERE topic = 'futures.order.cancel.event')
    ORDER BY order_id, message_id
)
SELECT user_id, symbol,
       count(*) AS open_orders,
       sum(margin_amount) AS margin,
       sum(engine_price * engine_amount) AS notional,
       max(leverage) AS top_leverage,
       risk_config.max_leverage AS allowed_leverage,
       count(*) FILTER (leverage > risk_config.max_leverage) AS over_limit
FROM open LEFT JOIN $current_accounts USING (user_id)
GROUP BY ALL
