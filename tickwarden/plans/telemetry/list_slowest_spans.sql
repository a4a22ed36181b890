SELECT service AS service_name,
       row_number() OVER (PARTITION BY service ORDER BY duration_ns DESC, trace_id, span_id)::INT AS slow_rank,
       trace_id, span_id, start_time, status_code,
       (duration_ns + 499999 + duration_ns // 1000000 % 2) // 1000000 AS duration_ms,
       span_name
FROM $distinct_spans
WHERE duration_ns >= 0
QUALIFY slow_rank <= 100
