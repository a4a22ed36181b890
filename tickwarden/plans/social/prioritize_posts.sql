WITH posts AS (
    SELECT DISTINCT post_id, coalesce(token_symbol, '') AS token_symbol,
           date_trunc('minute', event_time) AS window_start,
           coalesce(engagement, 0) AS engagement, len(regexp_extract_all(text, '[^\t-\r\x{85}\p{Z}]+')) AS tokens_count
    FROM social_posts
)
SELECT post_id, token_symbol, window_start,
       row_number() OVER (rivals ORDER BY engagement DESC, tokens_count, post_id)::INT AS priority,
       engagement, tokens_count, count(*) OVER rivals AS candidates
FROM posts
WHERE tokens_count > 0
WINDOW rivals AS (PARTITION BY token_symbol, window_start)
QUALIFY priority <= 5
