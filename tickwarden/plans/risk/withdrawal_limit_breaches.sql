WITH withdrawals AS (
    SELECT transfer_id, user_id, event_time, usd_value,
           sum(usd_value) OVER (PARTITION BY user_id, event_time::DATE ORDER BY event_time, transfer_id)
               AS day_total_usd
    FROM (SELECT DISTINCT * FROM fund_transfers)
    WHERE kind = 'withdrawal' AND isfinite(usd_value) AND usd_value > 0
)
SELECT w.*, risk_config.daily_withdrawal_limit AS daily_limit
FROM withdrawals w
JOIN user_accounts a ON a.user_id = w.user_id AND a.updated_at <= w.event_time
QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY updated_at DESC, change_id DESC) = 1
    AND NOT deleted AND day_total_usd > daily_limit
