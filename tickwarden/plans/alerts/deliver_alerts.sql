SELECT alert_id, emitted_at, rule_name, entity, e.user_id, alert_state, severity, observed, threshold,
       coalesce(NOT deleted, false) AS user_known,
       if(user_known, a.tier, NULL) AS tier,
       if(user_known, a.status, NULL) AS account_status,
       if(user_known, a.country, NULL) AS country,
       alert_state = 'firing' AS queued
FROM alert_events e
LEFT JOIN user_accounts a ON a.user_id = e.user_id AND a.updated_at <= e.emitted_at
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY updated_at DESC, change_id DESC) = 1
