-- Each span once, with a service that is never null and its latency if it has one.
SELECT DISTINCT ON (trace_id, span_id) *,
       coalesce(service_name, '') AS service,
       coalesce(status_code = 'Error', false) AS failed,
       CASE WHEN duration_ns >= 0 THEN duration_ns / 1e6 END AS latency_ms
FROM trace_spans
