SELECT user_id, window_start,
       count(*) AS fills,
       count(*) FILTER (taker) AS taker_fills,
       count(DISTINCT symbol) AS symbols,
       sum(price * quantity) AS notional
FROM (SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start FROM $user_fills)
GROUP BY ALL
HAVING count(*) > 20
