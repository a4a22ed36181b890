WITH logged AS (
    SELECT trace_id, coalesce(span_id, '') AS span_id, count(*) AS logs,
           count(*) FILTER (severity_number >= 17) AS error_logs, min(time_unix_nano) AS first_log_nano
    FROM log_records
    WHERE trace_id != ''
    GROUP BY ALL
)
SELECT l.*,
       CASE WHEN s.span_id IS NOT NULL THEN 'span'
            WHEN l.trace_id IN (SELECT trace_id FROM trace_spans) THEN 'trace' ELSE 'none' END AS link,
       service_name, span_name, status_code, duration_ns,
       l.trace_id IN (SELECT trace_id FROM trace_spans WHERE status_code = 'Error') AS trace_failed
FROM logged l
LEFT JOIN $distinct_spans s ON s.trace_id = l.trace_id AND s.span_id = l.span_id
