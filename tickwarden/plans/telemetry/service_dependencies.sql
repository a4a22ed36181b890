SELECT p.service AS caller, s.service AS callee, count(*) AS calls, count(DISTINCT s.trace_id) AS traces,
       count(*) FILTER (s.failed) AS errors, avg(s.latency_ms) AS mean_ms, max(s.latency_ms) AS max_ms
FROM $distinct_spans s
JOIN $distinct_spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
WHERE s.parent_span_id != '' AND p.service != s.service
GROUP BY ALL
