SELECT rule_name, entity, alert_id, emitted_at, alert_state, severity, observed, threshold, details
FROM alert_events
QUALIFY row_number() OVER (PARTITION BY rule_name, entity ORDER BY emitted_at DESC, alert_id DESC) = 1
