WITH timed AS (
    SELECT *, epoch_us(start_time) AS began, began + duration_ns // 1000 AS ended
    FROM $distinct_spans
    WHERE duration_ns >= 0
), edges AS (
    SELECT p.trace_id, p.span_id,
           least(greatest(unnest([c.began, c.ended]), p.began), p.ended) AS instant, unnest([1, -1]) AS change
    FROM timed p JOIN timed c ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id
    WHERE c.parent_span_id NOT IN ('', c.span_id)
), stretches AS (
    SELECT *, sum(change) OVER by_time AS children, lead(instant) OVER by_time - instant AS length
    FROM edges
    WINDOW by_time AS (PARTITION BY trace_id, span_id ORDER BY instant)
), waits AS (
    SELECT trace_id, span_id, sum(length) AS waited FROM stretches WHERE children > 0 GROUP BY ALL
)
SELECT service AS service_name, span_name, count(*) AS spans, sum(ended - began) / 1e3 AS total_ms,
       sum(ended - began - coalesce(waited, 0)) / 1e3 AS own_ms
FROM timed LEFT JOIN waits USING (trace_id, span_id)
GROUP BY ALL
