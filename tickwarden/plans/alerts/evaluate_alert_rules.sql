WITH findings(rule_name, entity_type, entity_id, found_at, value) AS (
    SELECT 'new_ip_withdrawal_alerts', 'user', user_id::VARCHAR, withdrawal_time, usd_value
    FROM $new_ip_withdrawal_alerts
    UNION ALL
    SELECT 'self_matched_trades', 'user', user_id::VARCHAR, trade_time, notional FROM $self_matched_trades
    UNION ALL
    SELECT 'order_velocity_alerts', 'user', user_id::VARCHAR, event_time, recent_orders FROM $order_velocity_alerts
    UNION ALL
    SELECT 'negative_buzz_spikes', 'token', token_symbol, window_start, negative_posts FROM $negative_buzz_spikes
    UNION ALL
    SELECT 'liquidity_drop_alerts', 'symbol', symbol, window_start, volume FROM $liquidity_drop_alerts
)
SELECT rule_name, entity_type, entity_id, date_trunc('minute', found_at) AS window_start,
       count(*) AS findings, max(value) AS observed
FROM findings
GROUP BY ALL
