SELECT trace_id, span_id, coalesce(parent_span_id, '') AS parent_span_id, start_time, duration_ns,
       service AS service_name, span_name, coalesce(span_kind, '') AS span_kind,
       coalesce(status_code, 'Unset') AS status_code, coalesce(status_message, '') AS status_message,
       list_sort([{'key': e.key, 'value': coalesce(e.value, '')}
                  FOR e IN coalesce(map_entries(resource_attributes), [])]) AS resource_attributes,
       list_sort([{'key': e.key, 'value': coalesce(e.value, '')}
                  FOR e IN coalesce(map_entries(span_attributes), [])]) AS span_attributes
FROM $distinct_spans
WHERE duration_ns >= 0
