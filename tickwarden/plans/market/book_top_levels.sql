SELECT update_id, side, level_no, l.symbol, event_time, price, qty,
       sum(qty) OVER (PARTITION BY update_id, side ORDER BY level_no) AS cumulative_qty
FROM $book_levels l
JOIN $book_steps u USING (update_id)
WHERE update_type = 'snapshot' AND level_no <= 10
