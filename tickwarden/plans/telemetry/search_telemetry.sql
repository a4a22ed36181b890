WITH texts AS (
    SELECT 'log' AS source_kind, time_unix_nano, service_name, trace_id, body AS matched_text FROM log_records
    UNION ALL
    SELECT 'span', epoch_us(start_time) * 1000, service_name, trace_id, span_name FROM $distinct_spans
)
SELECT * FROM texts
WHERE list_has_all([lower(word) FOR word IN regexp_extract_all(matched_text, '\w+')], ['ledger', 'timeout'])
   OR contains(lower(matched_text), 'connection reset')
