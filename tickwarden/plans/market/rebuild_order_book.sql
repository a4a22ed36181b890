SELECT symbol, side, level_no, price, qty, updated_at
FROM $book_levels
WHERE update_id IN (SELECT arg_max(update_id, step) FROM $book_steps GROUP BY symbol)
