WITH RECURSIVE states AS MATERIALIZED (
    SELECT update_id, symbol, event_time, best_bid, best_ask, bid_volume + ask_volume AS volume, step FROM $book_tops
), kept AS (
    SELECT * FROM states WHERE step = 1
    UNION ALL
    SELECT s.*
    FROM kept k
    JOIN states s ON s.symbol = k.symbol AND s.step > k.step
    WHERE s.best_bid IS DISTINCT FROM k.best_bid
       OR s.best_ask IS DISTINCT FROM k.best_ask
       OR abs(s.volume - k.volume) > 0.25 * k.volume
    QUALIFY row_number() OVER (PARTITION BY s.symbol ORDER BY s.step) = 1
)
SELECT * EXCLUDE (step) FROM kept
