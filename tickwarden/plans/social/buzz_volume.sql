SELECT token_symbol, sentiment_label, time_bucket(INTERVAL 30 MINUTE, event_time) AS window_start,
       count(*) AS posts,
       count(DISTINCT source) AS sources,
       sum(buzz)::BIGINT AS total_buzz,
       avg(sentiment_score::DOUBLE) AS mean_score,
       sum(sentiment_score::DOUBLE * buzz) FILTER (buzz > 0) / sum(buzz) FILTER (buzz > 0) AS weighted_score
FROM $ingest_social_sentiment
GROUP BY ALL
