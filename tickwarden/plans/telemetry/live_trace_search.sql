WITH spans AS (
    SELECT *,
           status_code ILIKE '%err%'
               AND coalesce(span_attributes['build'], resource_attributes['build']) ILIKE '%canary%'
               AND coalesce(span_attributes['deployment.environment'], resource_attributes['deployment.environment'], '')
                   NOT ILIKE '%staging%' AS is_match
    FROM $distinct_spans
), traces AS (
    SELECT trace_id,
           first(span_name ORDER BY start_time, span_id) FILTER (coalesce(parent_span_id, '') = '') AS root_name,
           count(*) FILTER (is_match) AS matches,
           count(*) AS spans
    FROM spans
    GROUP BY ALL
), newest AS (
    SELECT DISTINCT ON (trace_id) * FROM spans WHERE is_match ORDER BY trace_id, start_time DESC, span_id DESC
)
SELECT trace_id, row_number() OVER (ORDER BY start_time DESC, trace_id) AS recency,
       span_id, start_time, service_name, status_code,
       if(duration_ns >= 0, (duration_ns + 499999 + duration_ns // 1000000 % 2) // 1000000, NULL) AS duration_ms,
       span_name, root_name, matches, spans
FROM newest
JOIN traces USING (trace_id)
