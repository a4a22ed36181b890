WITH calls AS (
    SELECT failed, duration_ns,
           regexp_replace(span_attributes['db.statement'], '''([^'']|'''')*''', '?', 'g') AS no_strings,
           regexp_replace(no_strings, '\b\d+(\.\d+)?\b', '?', 'g') AS no_numbers,
           trim(regexp_replace(no_numbers, '[\t-\r ]+', ' ', 'g'), ' ') AS spaced,
           translate(spaced, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM $distinct_spans
    WHERE duration_ns >= 0 AND no_strings IS NOT NULL
)
SELECT regexp_replace(plain, '\( *\?( *, *\?)* *\)', '(?)', 'g') AS query_pattern,
       count(*) AS calls,
       count(*) FILTER (failed) AS errors,
       sum(duration_ns)::BIGINT AS total_ns,
       max(duration_ns) AS max_ns,
       avg(duration_ns) / 1e6 AS mean_ms,
       row_number() OVER (ORDER BY total_ns DESC, query_pattern) AS time_rank
FROM calls
GROUP BY query_pattern
