SELECT service AS service_name,
       regexp_replace(trim(regexp_replace(coalesce(body, ''), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' '),
                      '"[^"]*"|\w*\d\w*', '?', 'g') AS pattern,
       count(*) AS logs,
       count(*) FILTER (severity_number >= 17) AS error_logs,
       min(event_time) AS first_seen,
       max(event_time) AS last_seen
FROM $timed_logs
GROUP BY ALL
