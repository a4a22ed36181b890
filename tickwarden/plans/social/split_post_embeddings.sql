WITH posts AS (
    SELECT DISTINCT post_id, coalesce(token_symbol, '') AS token_symbol, event_time::DATE AS event_day,
           coalesce(len(embedding) = 16 AND len([x FOR x IN embedding IF isfinite(x)]) = 16
                    AND len([x FOR x IN embedding IF x != 0]) > 0, false) AS has_vector,
           coalesce(engagement, 0) AS engagement, embedding
    FROM social_posts
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY token_symbol, event_day, has_vector ORDER BY engagement DESC, post_id) <= 3
               AND has_vector AS keeps
    FROM posts
)
SELECT post_id, token_symbol, event_day, has_vector, if(keeps, post_id, NULL) AS vector_id,
       if(keeps, embedding, []) AS embedding
FROM ranked
