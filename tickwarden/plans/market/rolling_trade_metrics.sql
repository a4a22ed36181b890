SELECT t.event_id, t.symbol, t.event_time,
       count(*) AS trade_count,
       sum(f.quantity) AS volume,
       sum(f.price * f.quantity) / sum(f.quantity) AS vwap,
       max(f.price) AS high_price,
       min(f.price) AS low_price,
       coalesce(sum(f.quantity) FILTER (f.side = 'BUY'), 0) / sum(f.quantity) AS buy_share
FROM $taker_trades t
JOIN $taker_trades f
  ON f.symbol = t.symbol AND f.event_time > t.event_time - INTERVAL 1 HOUR AND f.event_time <= t.event_time
GROUP BY ALL
