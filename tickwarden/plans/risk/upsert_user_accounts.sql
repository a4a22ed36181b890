SELECT user_id, change_id, updated_at, tier, status, country,
       risk_config.daily_withdrawal_limit, risk_config.max_leverage
FROM $current_accounts
