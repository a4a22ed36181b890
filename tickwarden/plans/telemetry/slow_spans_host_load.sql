SELECT trace_id, span_id, start_time, duration_ns, resource_attributes['host.name'] AS host_name,
       point_time AS measured_at, reading AS cpu_utilization
FROM (SELECT * FROM $distinct_spans WHERE duration_ns > 100000000) s
LEFT JOIN (
    SELECT * FROM metric_points WHERE metric_kind = 'gauge' AND metric_name = 'cpu.utilization' AND isfinite(reading)
) p ON p.host_name = resource_attributes['host.name']
   AND point_time BETWEEN start_time - INTERVAL 60 SECOND AND start_time
QUALIFY row_number() OVER (PARTITION BY trace_id, span_id ORDER BY point_time DESC, reading DESC) = 1
