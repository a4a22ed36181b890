WITH books AS $book_tops,
grid AS (
    SELECT DISTINCT symbol, time_bucket(INTERVAL 5 SECOND, event_time) + to_seconds(5 * unnest(range(8))) AS sample_time
    FROM books
)
SELECT g.symbol, sample_time, update_id AS last_update_id, best_bid, best_ask, best_ask - best_bid AS spread,
       bid_volume, ask_volume
FROM grid g
JOIN books b ON b.symbol = g.symbol AND event_time <= sample_time AND event_time > sample_time - INTERVAL 30 SECOND
QUALIFY row_number() OVER (PARTITION BY g.symbol, sample_time ORDER BY step DESC) = 1
