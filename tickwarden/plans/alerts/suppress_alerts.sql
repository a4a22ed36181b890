WITH RECURSIVE firing AS MATERIALIZED (
    SELECT DISTINCT alert_id, rule_name, entity, emitted_at FROM alert_events WHERE alert_state = 'firing'
), sent AS (
    SELECT * FROM firing QUALIFY row_number() OVER (PARTITION BY rule_name, entity ORDER BY emitted_at, alert_id) = 1
    UNION ALL
    SELECT f.alert_id, rule_name, entity, f.emitted_at
    FROM sent s JOIN firing f USING (rule_name, entity)
    WHERE f.emitted_at >= s.emitted_at + INTERVAL 10 MINUTE
    QUALIFY row_number() OVER (PARTITION BY rule_name, entity ORDER BY f.emitted_at, f.alert_id) = 1
)
SELECT s.alert_id, rule_name, entity, s.emitted_at, count(*) - 1 AS suppressed
FROM sent s JOIN firing f USING (rule_name, entity)
WHERE f.emitted_at >= s.emitted_at AND f.emitted_at < s.emitted_at + INTERVAL 10 MINUTE
GROUP BY ALL
