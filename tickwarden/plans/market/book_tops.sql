-- The ten best levels per side after every update.
SELECT u.symbol, u.update_id, u.event_time, u.update_type, u.step,
       max(price) FILTER (side = 'bid') AS best_bid,
       min(price) FILTER (side = 'ask') AS best_ask,
       coalesce(sum(qty) FILTER (side = 'bid'), 0) AS bid_volume,
       coalesce(sum(qty) FILTER (side = 'ask'), 0) AS ask_volume,
       coalesce(list({'price': price, 'qty': qty} ORDER BY level_no) FILTER (side = 'bid'), []) AS bids,
       coalesce(list({'price': price, 'qty': qty} ORDER BY level_no) FILTER (side = 'ask'), []) AS asks
FROM $book_steps u
LEFT JOIN (SELECT * FROM $book_levels WHERE level_no <= 10) l USING (update_id)
GROUP BY ALL
