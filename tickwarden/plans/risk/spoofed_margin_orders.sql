WITH user_orders AS (SELECT * FROM margin_orders), trades AS (SELECT * FROM margin_trades)
SELECT * FROM $spoofed_orders
