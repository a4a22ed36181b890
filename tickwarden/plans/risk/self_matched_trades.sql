SELECT b.event_id AS buy_event_id, s.event_id AS sell_event_id, trade_id, symbol, user_id,
       greatest(b.event_time, s.event_time) AS trade_time,
       least(b.quantity, s.quantity) AS quantity,
       least(b.quantity, s.quantity) * b.price AS notional
FROM $user_fills b
JOIN $user_fills s USING (symbol, trade_id, user_id)
WHERE b.side = 'BUY' AND s.side = 'SELL'
