SELECT service AS service_name, span_name, time_bucket(INTERVAL 5 MINUTE, start_time) AS window_start,
       count(*) AS requests,
       count(*) / 300 AS requests_per_second,
       avg(failed::INT) AS error_share,
       avg(latency_ms) AS mean_ms,
       quantile_cont(latency_ms, 0.5) AS p50_ms,
       quantile_cont(latency_ms, 0.95) AS p95_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms
FROM $distinct_spans
GROUP BY ALL
