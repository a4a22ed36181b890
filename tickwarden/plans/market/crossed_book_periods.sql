WITH books AS $book_tops,
runs AS (
    SELECT *, step - row_number() OVER (PARTITION BY symbol ORDER BY step) AS run FROM books WHERE best_bid >= best_ask
), periods AS (
    SELECT symbol, arg_min(update_id, step) AS first_update_id, min(event_time) AS started_at, count(*) AS updates,
           max(1e4 * (best_bid - best_ask) / ((best_bid + best_ask) / 2)) AS max_overlap_bps, max(step) + 1 AS step
    FROM runs
    GROUP BY symbol, run
)
SELECT symbol, first_update_id, started_at, event_time AS ended_at, updates, max_overlap_bps
FROM periods LEFT JOIN books USING (symbol, step)
