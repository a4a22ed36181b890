WITH RECURSIVE spans AS MATERIALIZED (
    SELECT DISTINCT trace_id, span_id, nullif(parent_span_id, '') AS parent FROM trace_spans
), paths AS (
    SELECT trace_id, span_id, if(parent IS NULL, 'rooted', 'orphaned') AS attachment, [span_id] AS path
    FROM spans s ANTI JOIN spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent
    UNION ALL
    SELECT s.trace_id, s.span_id, attachment, list_append(path, s.span_id)
    FROM paths p JOIN spans s ON s.trace_id = p.trace_id AND s.parent = p.span_id
), below AS (
    SELECT trace_id, span_id, count(*) - 1 AS descendants
    FROM (SELECT trace_id, unnest(path) AS span_id FROM paths)
    GROUP BY ALL
)
SELECT trace_id, span_id, coalesce(attachment, 'cyclic') AS attachment, path[1] AS top_span_id,
       len(path)::INT - 1 AS depth, descendants
FROM spans
LEFT JOIN paths USING (trace_id, span_id)
LEFT JOIN below USING (trace_id, span_id)
