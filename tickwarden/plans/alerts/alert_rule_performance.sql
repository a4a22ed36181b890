SELECT rule_name,
       count(*) AS incidents,
       avg(alerts) AS alerts_per_incident,
       count(escalated_at) / count(*) AS escalated_share,
       count(resolved_at) / count(*) AS resolved_share,
       quantile_cont(wait, 0.5) AS p50_resolve_seconds,
       quantile_cont(wait, 0.95) AS p95_resolve_seconds
FROM (SELECT *, (epoch_us(resolved_at) - epoch_us(opened_at)) / 1e6 AS wait FROM $escalate_alert_incidents)
GROUP BY ALL
