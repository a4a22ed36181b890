WITH labelled AS (
    SELECT DISTINCT post_id, token_symbol, event_time,
           CASE WHEN regexp_full_match(sentiment_label, ' *[A-Za-z]+ *')
                 AND lower(trim(sentiment_label)) IN ('neg', 'negative', 'neu', 'neutral', 'pos', 'positive')
                THEN upper(trim(sentiment_label))[:3] END AS stated,
           CASE WHEN sentiment_score BETWEEN -1 AND 1 THEN
               CASE WHEN sentiment_score::DOUBLE < -5e-2 THEN 'NEG' WHEN sentiment_score::DOUBLE > 5e-2 THEN 'POS'
                    ELSE 'NEU' END
           END AS derived
    FROM social_posts
)
SELECT post_id, token_symbol, event_time,
       coalesce(stated, derived) AS label,
       CASE label WHEN 'NEG' THEN -1 WHEN 'NEU' THEN 0 WHEN 'POS' THEN 1 END AS label_code,
       CASE WHEN stated IS NOT NULL THEN 'label' WHEN derived IS NOT NULL THEN 'score' ELSE 'none' END AS label_source,
       coalesce(stated != derived, false) AS conflict
FROM labelled
