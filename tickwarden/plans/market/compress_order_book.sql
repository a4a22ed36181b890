SELECT symbol, time_bucket(INTERVAL 100 MILLISECOND, event_time) AS window_start,
       arg_max(bids, step) AS bids,
       arg_max(asks, step) AS asks,
       if(bool_or(update_type = 'snapshot'), 'snapshot', 'delta') AS update_type,
       count(*) AS updates
FROM $book_tops
GROUP BY ALL
