WITH posts AS (
    SELECT DISTINCT post_id, event_time, text, coalesce(token_symbol, '') AS token_symbol,
           date_trunc('minute', event_time) AS window_start
    FROM social_posts
    WHERE text != ''
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY token_symbol, window_start ORDER BY event_time, post_id) AS n FROM posts
)
SELECT token_symbol, window_start, (n - 1) // 500 AS batch_no,
       count(*) AS posts, sum(length(text))::BIGINT AS text_chars, list(post_id ORDER BY n) AS post_ids
FROM numbered
GROUP BY ALL
