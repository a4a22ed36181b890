WITH posts AS (
    SELECT DISTINCT post_id, clean_text, tokens_count AS cost, coalesce(engagement, 0) AS engagement
    FROM $redact_social_posts
    JOIN social_posts USING (post_id)
), texts AS (
    SELECT clean_text,
           if(sum(cost) OVER (ORDER BY max(engagement) DESC, cost, min(post_id)) <= sum(cost) OVER () / 2, 1, 2) AS run_no
    FROM posts
    WHERE clean_text != ''
    GROUP BY clean_text, cost
), tries AS (
    SELECT *, row_number() OVER (PARTITION BY text_hash ORDER BY reply_id)::INT AS attempt FROM model_replies
), successes AS (
    SELECT DISTINCT ON (text_hash) *
    FROM tries
    WHERE attempt <= 3 AND http_status = 200 AND sentiment_score BETWEEN -1 AND 1 AND tokens_count >= 0
    ORDER BY text_hash, attempt
)
SELECT post_id,
       CASE WHEN clean_text = '' THEN 'empty' WHEN attempt IS NULL THEN 'failed' ELSE 'scored' END AS status,
       run_no,
       if(clean_text = '', 0, coalesce(attempt, 3)) AS attempts,
       sentiment_score,
       CASE WHEN sentiment_score < -0.05 THEN 'negative' WHEN sentiment_score > 0.05 THEN 'positive'
            WHEN sentiment_score IS NOT NULL THEN 'neutral' END AS sentiment_label,
       tokens_count,
       coalesce(embedding, []) AS embedding
FROM posts
LEFT JOIN texts USING (clean_text)
LEFT JOIN successes ON text_hash = sha256(nullif(clean_text, ''))
