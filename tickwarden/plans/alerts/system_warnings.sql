WITH signs AS (
    SELECT service, start_time, failed, NULL AS severity_number FROM $distinct_spans
    UNION ALL
    SELECT service, event_time, NULL, severity_number FROM $timed_logs
)
SELECT service AS service_name, time_bucket(INTERVAL 5 MINUTE, start_time) AS window_start,
       count(failed) AS spans,
       count(*) FILTER (failed) AS failed_spans,
       count(*) FILTER (severity_number BETWEEN 17 AND 20) AS error_logs,
       count(*) FILTER (severity_number >= 21) AS fatal_logs,
       if(spans >= 20 AND 20 * failed_spans > spans AND fatal_logs > 0, 'critical', 'warning') AS severity
FROM signs
GROUP BY 1, 2
HAVING (spans >= 20 AND 20 * failed_spans > spans) OR fatal_logs > 0
