-- Every usable level that an update lists.
WITH listed AS (
    SELECT symbol, update_id, event_time, update_type, step, era, side,
           generate_subscripts(if(side = 'bid', bids, asks), 1) AS list_no,
           unnest(if(side = 'bid', bids, asks), recursive := true)
    FROM (SELECT *, unnest(['bid', 'ask']) AS side FROM $book_steps)
)
SELECT *, if(side = 'bid', -price, price) AS badness
FROM listed
WHERE isfinite(price) AND price > 0 AND isfinite(qty) AND qty >= 0
