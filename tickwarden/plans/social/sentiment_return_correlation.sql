WITH closes AS (
    SELECT symbol, event_time::DATE AS day, last(price ORDER BY event_time, event_id) AS price
    FROM $taker_trades
    GROUP BY ALL
), returns AS (
    SELECT c.symbol, c.day, c.price / p.price - 1 AS change, unnest([0, 1]) AS lag_days
    FROM closes c LEFT JOIN closes p ON p.symbol = c.symbol AND p.day = c.day - 1
), moods AS (
    SELECT token_symbol, event_time::DATE AS day, avg(sentiment_score::DOUBLE) AS mood
    FROM (SELECT DISTINCT * FROM social_posts WHERE sentiment_score BETWEEN -1 AND 1)
    GROUP BY ALL
)
SELECT symbol, lag_days, count(change + mood) AS paired_days,
       CASE WHEN paired_days >= 3 AND isfinite(corr(change, mood)) THEN corr(change, mood) END AS correlation
FROM returns r
LEFT JOIN moods m ON m.token_symbol = split_part(r.symbol, '-', 1) AND m.day = r.day - lag_days
GROUP BY symbol, lag_days
