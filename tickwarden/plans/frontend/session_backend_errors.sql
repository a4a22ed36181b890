WITH caused AS (
    SELECT DISTINCT span_attributes['session.id'] AS session_id, trace_id FROM trace_spans WHERE session_id != ''
), traced AS (
    SELECT session_id, count(DISTINCT trace_id) AS traces, count(*) AS spans,
           count(DISTINCT trace_id) FILTER (failed) AS failed_traces
    FROM caused JOIN $distinct_spans USING (trace_id)
    GROUP BY ALL
), logged AS (
    SELECT session_id, count(*) AS logs
    FROM caused JOIN log_records USING (trace_id)
    WHERE severity_number >= 17
    GROUP BY ALL
)
SELECT session_id, user_id, coalesce(event_count, 0) AS browser_events, traces, spans, failed_traces,
       coalesce(logs, 0) AS error_logs
FROM traced
LEFT JOIN logged USING (session_id)
LEFT JOIN $frontend_sessions USING (session_id)
