WITH fills AS (SELECT *, event_time::DATE AS day, if(side = 'BUY', 1, -1) * quantity AS bought FROM $user_fills),
closes AS (
    SELECT symbol, event_time::DATE AS event_day, last(price ORDER BY event_time, event_id) AS close_price
    FROM $valid_fills
    GROUP BY ALL
)
SELECT user_id, symbol, event_day,
       count(*) FILTER (day = event_day) AS fills,
       sum(bought) FILTER (day = event_day) AS net_bought,
       sum(bought) AS position,
       close_price,
       sum(bought * close_price) AS exposure,
       sum(bought * (close_price - price)) AS profit
FROM (SELECT DISTINCT user_id, symbol, day AS event_day FROM fills)
JOIN closes USING (symbol, event_day)
JOIN fills USING (user_id, symbol)
WHERE day <= event_day
GROUP BY ALL
