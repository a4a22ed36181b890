SELECT event_id, t.symbol, t.event_time, price, update_id AS book_update_id, best_bid, best_ask,
       if(side = 'SELL', -1, 1) * 10000 * (price - (best_bid + best_ask) / 2) / ((best_bid + best_ask) / 2)
           AS slippage_bps
FROM $taker_trades t
LEFT JOIN $book_tops b
       ON b.symbol = t.symbol AND b.event_time BETWEEN t.event_time - INTERVAL 60 SECOND AND t.event_time
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY step DESC) = 1
