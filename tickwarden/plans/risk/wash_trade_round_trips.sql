SELECT f.event_id, r.event_id AS reversal_event_id, user_id, symbol, f.side, f.quantity, f.event_time,
       (epoch_us(r.event_time) - epoch_us(f.event_time)) / 1e6 AS gap_seconds
FROM $user_fills f
JOIN $user_fills r USING (user_id, symbol)
WHERE r.side != f.side
  AND r.trade_id != f.trade_id
  AND (r.event_time, r.event_id) > (f.event_time, f.event_id)
  AND r.event_time <= f.event_time + INTERVAL 60 SECOND
  AND abs(r.quantity - f.quantity) <= 0.01 * f.quantity
  AND abs(r.price - f.price) <= 0.005 * f.price
QUALIFY row_number() OVER (PARTITION BY f.event_id ORDER BY r.event_time, r.event_id) = 1
