SELECT symbol, grain, date_trunc(grain, event_time) AS window_start,
       first(close_price ORDER BY event_time, message_id, item_no) AS open_price,
       max(close_price) AS high_price,
       min(close_price) AS low_price,
       last(close_price ORDER BY event_time, message_id, item_no) AS close_price,
       last(base_volume ORDER BY event_time, message_id, item_no) AS base_volume_24h,
       last(quote_volume ORDER BY event_time, message_id, item_no) AS quote_volume_24h,
       count(*) AS ticks
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM $ingest_market_ticks)
GROUP BY ALL
