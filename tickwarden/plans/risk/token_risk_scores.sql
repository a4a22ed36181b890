WITH signals AS (
    SELECT token_symbol, event_time::DATE AS event_day, avg((label = 'NEG')::INT) AS negative, 0 AS spread, 0 AS alerts
    FROM $harmonize_sentiment_labels
    WHERE label IS NOT NULL AND token_symbol != ''
    GROUP BY 1, 2
    UNION ALL
    SELECT split_part(symbol, '-', 1), event_time::DATE, 0, (max(price) - min(price)) / min(price), 0
    FROM $taker_trades
    GROUP BY symbol, 2
    UNION ALL
    SELECT split_part(symbol, '-', 1), window_start::DATE, 0, 0, 1 FROM $liquidity_drop_alerts
)
SELECT token_symbol, event_day,
       max(negative) AS negative_share, max(spread) AS price_range, sum(alerts)::BIGINT AS liquidity_alerts,
       100 * (1 - exp(-(0.8 * negative_share + 4 * price_range + 0.15 * liquidity_alerts))) AS risk_score
FROM signals
GROUP BY token_symbol, event_day
