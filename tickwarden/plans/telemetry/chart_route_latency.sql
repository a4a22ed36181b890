WITH calls AS (
    SELECT *, span_attributes['http.route'] AS route, date_trunc('hour', start_time) AS window_start
    FROM $distinct_spans
    WHERE route IS NOT NULL
), ranks AS (
    SELECT route, row_number() OVER (ORDER BY count(*) DESC, route)::INT AS place FROM calls GROUP BY route
), placed AS (
    SELECT *, if(place <= 5, place, 0) AS series_no, if(place <= 5, route, '(other)') AS series_name
    FROM calls JOIN ranks USING (route)
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT window_start) FROM placed)) AS window_start
    FROM (SELECT DISTINCT series_no, series_name FROM placed)
)
SELECT series_no, window_start, series_name,
       count(route) AS spans, count(*) FILTER (failed) AS errors, count(DISTINCT trace_id) AS traces,
       min(latency_ms) AS min_ms, avg(latency_ms) AS mean_ms, max(latency_ms) AS max_ms
FROM grid LEFT JOIN placed USING (series_no, series_name, window_start)
GROUP BY ALL
