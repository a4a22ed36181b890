SELECT symbol, date_trunc('minute', event_time) AS window_start,
       first(price ORDER BY event_time, event_id) AS open_price,
       max(price) AS high_price,
       min(price) AS low_price,
       last(price ORDER BY event_time, event_id) AS close_price,
       count(*) AS trade_count,
       sum(quantity) AS volume,
       coalesce(sum(quantity) FILTER (side = 'BUY'), 0) AS buy_volume,
       sum(price * quantity) AS notional,
       sum(price * quantity) / sum(quantity) AS vwap
FROM $taker_trades
GROUP BY ALL
