WITH filled AS (
    SELECT DISTINCT event_id, event_time, user_id, order_id, symbol, side, if(side = 'BUY', 1, 2) AS side_code,
           coalesce(order_type, '') AS order_type, coalesce(price, 0) AS price, coalesce(quantity, 0) AS quantity,
           coalesce(filled_quantity, 0) AS filled_quantity, coalesce(status, '') AS status,
           coalesce(metadata, '') AS metadata
    FROM user_orders
    WHERE side IN ('BUY', 'SELL')
)
SELECT * FROM filled WHERE list_bool_and([isfinite(n) AND n >= 0 FOR n IN [price, quantity, filled_quantity]])
