WITH linked AS (
    SELECT *,
           lag(alert_state) OVER by_time = 'firing'
               AND emitted_at <= lag(emitted_at) OVER by_time + INTERVAL 30 MINUTE AS joins,
           if(lead(alert_state) OVER by_time = 'resolved', lead(emitted_at) OVER by_time, NULL) AS resolution
    FROM (SELECT DISTINCT * FROM alert_events WHERE alert_state IN ('firing', 'resolved'))
    WINDOW by_time AS (PARTITION BY rule_name, entity ORDER BY emitted_at, alert_id)
), numbered AS (
    SELECT *,
           count(*) FILTER (joins IS NOT TRUE) OVER (PARTITION BY rule_name, entity ORDER BY emitted_at, alert_id)
               AS run
    FROM linked
    WHERE alert_state = 'firing'
)
SELECT first(alert_id ORDER BY emitted_at, alert_id) AS incident_id, rule_name, entity, opened_at,
       max(emitted_at) AS last_fired_at,
       count(*) AS alerts,
       max(resolution) AS resolved_at,
       min(emitted_at) FILTER (severity = 'critical' OR emitted_at >= opened_at + INTERVAL 30 MINUTE) AS escalated_at
FROM (SELECT *, min(emitted_at) OVER (PARTITION BY rule_name, entity, run) AS opened_at FROM numbered)
GROUP BY rule_name, entity, run, opened_at
