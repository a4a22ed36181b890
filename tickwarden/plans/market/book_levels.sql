-- The whole book after every update.
WITH lifetimes AS (
    SELECT *, lead(step, 1, 9e18::BIGINT) OVER (PARTITION BY symbol, era, side, price ORDER BY step, list_no) AS ended
    FROM $level_changes
)
SELECT u.symbol, u.update_id, u.step, l.side, l.price, l.qty, l.event_time AS updated_at,
       row_number() OVER (PARTITION BY u.update_id, l.side ORDER BY l.badness)::INT AS level_no
FROM $book_steps u
JOIN lifetimes l ON l.symbol = u.symbol AND l.era = u.era AND u.step >= l.step AND u.step < l.ended
WHERE l.qty > 0
