WITH counts AS (
    SELECT token_symbol, time_bucket(INTERVAL 30 MINUTE, event_time) AS window_start, count(*) AS n
    FROM $harmonize_sentiment_labels
    WHERE label = 'NEG' AND token_symbol != ''
    GROUP BY ALL
)
SELECT c.token_symbol, c.window_start, c.n AS negative_posts, p.n AS previous_posts,
       100 * (c.n - p.n) / p.n AS increase_pct
FROM counts c
JOIN counts p ON p.token_symbol = c.token_symbol AND p.window_start = c.window_start - INTERVAL 30 MINUTE
WHERE c.n > 3 * p.n
