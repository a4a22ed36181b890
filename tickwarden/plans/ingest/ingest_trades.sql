SELECT event_id, event_time, symbol, trade_id, price, quantity, side, if(side = 'BUY', 1, 2) AS side_code,
       coalesce(taker, false) AS taker, coalesce(order_id, 0) AS order_id, coalesce(metadata, '') AS metadata
FROM $valid_fills
