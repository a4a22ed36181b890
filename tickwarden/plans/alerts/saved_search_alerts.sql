WITH logged_hours AS (SELECT DISTINCT service, date_trunc('hour', event_time) AS hour FROM $timed_logs),
all_hours AS (
    SELECT service, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
    FROM logged_hours
    GROUP BY service
)
SELECT 'error_burst' AS rule_name, service AS service_name, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       count(*)::DOUBLE AS observed, 3::DOUBLE AS threshold
FROM $timed_logs
WHERE severity_number >= 17
GROUP BY 2, 3
HAVING count(*) >= 3
UNION ALL
SELECT 'slow_calls', service, time_bucket(INTERVAL 5 MINUTE, start_time), avg(latency_ms), 50
FROM $distinct_spans
WHERE span_kind = 'Server'
GROUP BY 2, 3
HAVING avg(latency_ms) > 50
UNION ALL
SELECT 'silent_service', service, hour, 0, 1 FROM all_hours ANTI JOIN logged_hours USING (service, hour)
